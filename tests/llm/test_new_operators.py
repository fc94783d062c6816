"""MinHash near duplicates, conversation repair and source vocabularies against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from trialscope.llm import divergence, lines, minhash, repair, secrets

R = random.Random(7)
WORDS = [f"{a}{b}" for a in ("ba", "de", "fi", "go", "lu", "mé") for b in ("n", "r", "st", "x", "Q", "t9")]


def prose(n: int) -> list[str]:
    return [R.choice(WORDS) + str(R.randint(0, 9)) for _ in range(n)]


def near_copies() -> list[str | None]:
    """Made-up texts: families with edits of any size, exact copies, short, empty and long ones."""
    texts = [None, "", " \n", "one", "One", "one two", "one two", " ".join(prose(20_000))]
    for size in (30, 200, 600):
        base = prose(size)
        for edits in (0, 0, 1, 1, 2, 3, 5, 8, 12):
            words = list(base)
            for _ in range(edits):
                words[R.randrange(size)] = "edited" + str(R.random())
            texts.append(" ".join(words))
    return texts


def components(texts: list[str | None], width: int, percent: int) -> list[tuple[int, int, int]]:
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    of = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and of[i] != of[j]:
                old, new = max(of[i], of[j]), min(of[i], of[j])
                of = [new if c == old else c for c in of]
    return [(i, len(s), c) for i, (s, c) in enumerate(zip(sets, of))]


def test_minhash_components(spark):
    texts = near_copies()
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, n int, keys string")
    found = sorted(map(tuple, minhash.linked_components(docs).collect()))
    assert found == components(texts, 5, 85)
    assert minhash.linked_components(docs.limit(0)).count() == 0


def test_signatures_within_the_distance_share_a_key():
    values = minhash.signature(minhash.shingles(" ".join(prose(100)), 5))
    for _ in range(300):
        other = values.copy()
        for place in R.sample(range(minhash.POSITIONS), 15):
            other[place] ^= other.dtype.type(R.randint(1, 65535))
        assert set(minhash.chunk_keys(values)) & set(minhash.chunk_keys(other))


NEXT = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}


def audits(turns: list[tuple[str, str]], state: str = "", cost: int = 0, audit: str = "", most: int = 30):
    """Every repair of up to ``most``, by trying all edits."""
    if cost > most:
        return
    if not turns and state in ("", "a"):
        yield cost, audit
    reply = "a" if state == "u" else "u"
    yield from audits(turns, reply, cost + 3, audit + "I", most)
    if turns:
        (role, fault), rest = turns[0], turns[1:]
        yield from audits(rest, state, cost + 4, audit + "D", most)
        extra = 3 if fault == repair.CUT else 0
        if fault != repair.LOST:
            yield from audits(rest, reply, cost + 3 + extra, audit + "R", most)
            if role in NEXT[state]:
                yield from audits(rest, NEXT[state][role], cost + extra, audit + "K", most)


def test_least_repair_against_all_repairs():
    for _ in range(150):
        turns = [(R.choice("suua-a"), R.choice("...tx")) for _ in range(R.randint(0, 4))]
        assert repair.least_repair("".join(map("".join, turns))) == min(audits(turns, most=4 * len(turns)))


def test_repaired_conversations(spark):
    # Made-up turns: a blank, a repeated and a truncated one, a missing number, nulls and an odd role.
    rows = [(1, 1, "user", "Hi."), (1, 1, "user", "Hi."), (1, 4, "assistant", "Well"), (2, None, None, None),
            (3, 0, "system", "Be kind."), (3, 1, "tool", "So?"), (3, 2, "assistant", "Yes!"), (None, 5, "user", "Lost.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {r.conv_id: r for r in repair.repair_conversations(turns).collect()}
    one = found[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal, one.cost, one.audit) == (2, 0, 1, 1, 1, 7, "KDK")
    assert [tuple(t) for t in one.turns] == [("user", "Hi."), ("assistant", "Well")]
    assert (found[2].blank, found[2].audit, found[2].turns) == (1, "D", [])
    assert [tuple(t) for t in found[3].turns] == [("system", "Be kind."), ("user", "So?"), ("assistant", "Yes!")]
    assert found[None].audit == "KI" and found[None].turns[1] == ("assistant", "")
    assert repair.repair_conversations(turns.limit(0)).count() == 0


def strays(rows: list[tuple], top: int) -> set[tuple]:
    """The vocabulary report, computed from its definition."""
    with_term, counts = defaultdict(Counter), {}
    for lang, source, text in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        with_term[lang or ""].update(set(terms))
        counts.setdefault((lang or "", source or ""), Counter()).update(terms)
    report = set()
    for lang, docs in with_term.items():
        kept = [t for t, n in docs.items() if n >= 3]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 1) // (total + len(kept)) for t in kept}

        own = {s: shares(c) for (of, s), c in counts.items() if of == lang}
        whole = shares(sum((c for (of, _), c in counts.items() if of == lang), Counter()))
        for s, p in own.items():
            pairs = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), o.encode()) for o, q in own.items() if o != s]
            terms = [(-((p[t] - whole[t]) ** 2 // whole[t]), t.encode()) for t in kept if counts[lang, s][t] and p[t] > whole[t]]
            for part, found in (("pair", pairs), ("term", terms)):
                report |= {(lang, s, part, item.decode(), -v, i + 1) for i, (v, item) in enumerate(sorted(found)[:top if part == "term" else None])}
    return report


@pytest.mark.parametrize("digest_bits", [64, 3])
def test_divergence(spark, digest_bits):
    rows = [(R.choice(["en", "fr", None]), R.choice(["a", "b", "é", None]), " ".join(prose(R.randint(0, 60)))) for _ in range(60)]
    rows += [("en", "silent", None), ("xx", "a", "rare"), ("xx", "b", ""), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, "lang string, source string, text string")
    found = [tuple(r) for r in divergence.divergence(docs, top=20, digest_bits=digest_bits).collect()]
    assert len(found) == len(set(found)) and set(found) == strays(rows, 20)
    if digest_bits == 64:
        assert divergence.divergence(docs.limit(0)).count() == 0


def test_short_pages_lose_their_menu(spark):
    pages = spark.createDataFrame([(i, "site", f"Home | News\nAbout us\npage {i}") for i in range(300)],
                                  "doc_id long, source string, text string")
    assert {r.text for r in lines.without_boilerplate(pages).collect()} == {f"page {i}" for i in range(300)}
    assert {r.n_dropped for r in lines.without_boilerplate(pages, copy_percent=60).collect()} == {0}


def test_a_secret_in_many_copies_is_no_word(spark):
    # A made-up password that many documents repeat.
    docs = spark.createDataFrame([(i, "the staging password is vqkzjwxbtrphn") for i in range(100)], "doc_id long, text string")
    assert "vqkzjwxbtrphn" not in secrets.common_words(docs) and "staging" in secrets.common_words(docs)
