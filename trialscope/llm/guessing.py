"""How many guesses a password takes: the cheapest way to cut it into guessable parts.

``guess_cost`` gives the base-10 logarithm of the guesses an attacker needs who
tries common words and passwords, dates, repeats, runs and keyboard walks before
brute force. Which words are common is the caller's to say: ``with_words`` puts a
ranked dictionary beside the passwords.
"""

from __future__ import annotations

import re
from functools import lru_cache
from math import log10

#: Words common in passwords, most common first.
COMMON_WORDS = """password pass admin welcome login secret test user root guest master changeme default
letme monkey dragon shadow sunshine princess football baseball iloveyou love hello summer winter spring
autumn trust super hunter ranger soccer hockey killer pepper charlie michael jordan thomas jennifer
daniel ashley jessica andrew robert george computer internet server database example sample demo temp
private public access token key code data cloud prod production staging backup system office company
money freedom whatever cheese coffee cookie orange banana purple silver golden diamond monday friday
january february march april june july august september october november december""".split()
#: Passwords most often found in published leaks, most common first.
COMMON_PASSWORDS = """123456 password 12345678 qwerty 123456789 12345 1234 111111 1234567 dragon 123123 baseball
abc123 football monkey letmein 696969 shadow master 666666 qwertyuiop 123321 mustang 1234567890 michael 654321
superman 1qaz2wsx 7777777 121212 000000 qazwsx 123qwe killer trustno1 jordan jennifer zxcvbnm asdfgh hunter buster
soccer harley batman andrew tigger sunshine iloveyou charlie robert thomas hockey ranger daniel starwars 112233
george computer michelle jessica pepper zxcvbn 555555 11111111 131313 freedom 777777 maggie 159753 aaaaaa ginger
princess joshua cheese amanda summer ashley nicole chelsea matthew access yankees 987654321 dallas austin thunder
taylor matrix welcome passw0rd password1 qwerty123 1q2w3e4r admin123""".split()
#: Longer words are cut into parts.
LONGEST_WORD = 24
#: Digits and signs that stand for letters.
LEET = str.maketrans("4301$5@7", "aeolssat")
KEY_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
DATE = re.compile(r"(?:(?:0?[1-9]|[12]\d|3[01])([-/._]?)(?:0?[1-9]|1[0-2])\1(?:19|20)\d\d"
                  r"|(?:19|20)\d\d([-/._]?)(?:0[1-9]|1[0-2])\2(?:0[1-9]|[12]\d|3[01])|(?:19|20)\d\d)")
REPEAT = re.compile(r"(.{1,4}?)\1{2,}", re.S)
#: Each further part multiplies the guesses by this, as its place must be guessed too.
PART_COST = log10(4)


def with_words(words: list[str]) -> dict[str, int]:
    """Ranks of ``words``, most common first, and of the common passwords; the better rank counts."""
    ranks: dict[str, int] = {}
    for listed in (COMMON_WORDS, COMMON_PASSWORDS, words):
        for rank, word in enumerate(listed, 1):
            ranks[word] = min(rank, ranks.get(word, rank))
    return ranks


RANKS = with_words([])


@lru_cache(maxsize=1)
def neighbours() -> frozenset[str]:
    """Pairs of keys that touch on a keyboard, and pairs of following letters or digits."""
    at = {key: (r, c) for r, row in enumerate(KEY_ROWS) for c, key in enumerate(row)}
    near = {a + b for a, (r, c) in at.items() for b, (s, d) in at.items()
            if a != b and abs(r - s) <= 1 and abs(c - d) <= 1}
    runs = "abcdefghijklmnopqrstuvwxyz", "0123456789"
    return frozenset(near | {p for run in runs for a, b in zip(run, run[1:]) for p in (a + b, b + a)})


def char_cost(c: str) -> float:
    """Brute force over the character's own class."""
    if c.isdigit():
        return 1.0
    return log10(26) if c.isalpha() else log10(33)


def guess_cost(value: str, ranks: dict[str, int] = RANKS) -> float:
    """log10 of the fewest guesses, by dynamic programming over cut positions.

    Time is linear in the length: a word has a bounded length, and dates,
    repeats and walks are taken as far as they go from each position.
    """
    low = value.lower()
    plain = low.translate(LEET)
    near = neighbours()
    n = len(value)
    walk = [1] * (n + 1)
    for i in range(n - 2, -1, -1):
        if low[i:i + 2] in near:
            walk[i] = walk[i + 1] + 1
    repeats = {m.start(): m for m in REPEAT.finditer(low)}
    best = [0.0] + [float("inf")] * n
    brute = [float("inf")] * (n + 1)  # best cost where the last part is brute force, which may go on
    for i in range(n):
        here = min(best[i], brute[i])
        part = here + (PART_COST if i else 0.0)
        brute[i + 1] = min(part, brute[i]) + char_cost(value[i])
        for j in range(i + 3, min(n, i + LONGEST_WORD) + 1):
            rank = ranks.get(low[i:j]) or ranks.get(plain[i:j])
            if rank:
                changed = value[i:j] != (low if low[i:j] in ranks else plain)[i:j]
                best[j] = min(best[j], part + log10(rank + 1) + changed * 0.6)
        if walk[i] >= 3:
            best[i + walk[i]] = min(best[i + walk[i]], part + log10(47) + log10(walk[i]) + 0.3 * walk[i])
        if i in repeats:
            m = repeats[i]
            times = (m.end() - i) / len(m[1])
            best[m.end()] = min(best[m.end()], part + sum(map(char_cost, m[1])) + log10(times))
        if value[i].isdigit():
            m = DATE.match(value, i)
            if m:
                days = 150 * (365 if m.end() - i > 4 else 1)
                best[m.end()] = min(best[m.end()], part + log10(days))
    return min(best[n], brute[n])
