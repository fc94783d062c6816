"""Signature rules for licence texts, notices and mentions.

A rule is matched against a text's lower-case words joined by single spaces, so
"Version 2.0" reads "version 2 0" there. Each has a level (0: the licence's own
wording or a full notice, 1: its name with a version, 2: its name, 3: a general
remark), a label, a keyword that any match contains, and a regular expression.
Inside an expression a space separates words and ``~`` stands for up to six
words in between.
"""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    level: int
    label: str
    keyword: str
    pattern: str


#: level | label | keyword | expression
WRITTEN = """
0|mit|free of charge|permission is hereby granted free of charge to any person obtaining a copy
0|mit|substantial portions|shall be included in all copies or substantial portions of the software
0|mit|mit license|licensed under (the )?(terms of the )?mit license
0|mit|mit license|released under (the )?(terms of the )?mit license
0|mit|mit license|distributed under (the )?(terms of the )?mit license
1|mit|spdx|spdx license identifier mit
2|mit|expat|expat license
2|mit|mit licen|mit licen[cs]ed?
0|mit-0|no attribution|mit no attribution( license)?
0|isc|permission to use copy modify|permission to use copy modify and (or )?distribute this software for any purpose with or without fee is hereby granted
2|isc|isc license|isc license
0|0bsd|zero clause|(bsd )?zero clause( bsd)? license
0|bsd|redistribution and use|redistribution and use in source and binary forms with or without modification are permitted
0|bsd-3-clause|neither the name|neither the names? of( [^ ]+){1,30}? may be used to endorse or promote products
0|bsd-4-clause|advertising materials|all advertising materials mentioning features or use of this software must display
1|bsd-2-clause|bsd|(simplified|freebsd|2 clause|two clause) bsd( license)?
1|bsd-2-clause|bsd|bsd (2|two) clause( license)?
1|bsd-3-clause|bsd|(new|modified|revised|3 clause|three clause) bsd( license)?
1|bsd-3-clause|bsd|bsd (3|three) clause( license)?
1|bsd-4-clause|bsd|(original|old|4 clause|four clause) bsd( license)?
2|bsd|bsd licen|bsd licen[cs]ed?
2|bsd|bsd style|bsd style license
0|apache-2.0|apache license|licensed under the apache license version 2 0
0|apache-2.0|apache org|you may not use this file except in compliance with the license you may obtain a copy of the license at (https? )?(www )?apache org licenses license 2 0
0|apache-2.0|apache org|(www )?apache org licenses license 2 0
1|apache-2.0|apache|apache (software )?license (version |v)?2( 0)?
1|apache-1.1|apache|apache (software )?license (version |v)?1 1
1|apache-1.0|apache|apache (software )?license (version |v)?1 0
1|apache-2.0|apache 2|apache 2( 0)?( license)?
2|apache|apache|apache (software )?licen[cs]ed?
0|gpl|general public license|you can redistribute it and or modify it under the terms of the gnu general public license
0|lgpl|general public license|you can redistribute it and or modify it under the terms of the gnu (lesser|library) general public license
0|agpl|general public license|you can redistribute it and or modify it under the terms of the gnu affero general public license
0|gpl|general public license|licensed under the (gnu )?general public license
0|gfdl|free documentation|permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license
2|gfdl|free documentation|(gnu )?free documentation license
2|gpl|general public license|(gnu )?general public license
2|lgpl|general public license|(gnu )?(lesser|library) general public license
2|agpl|general public license|(gnu )?affero general public license
2|gpl|gpl|gpl(ed| licensed| license)?
2|lgpl|lgpl|lgpl( licensed| license)?
2|agpl|agpl|agpl( licensed| license)?
1|gpl-classpath-exception|classpath exception|(with )?(the )?classpath exception
0|mpl-2.0|mozilla public|this source code form is subject to the terms of the mozilla public license v 2 0
1|mpl-2.0|mozilla public|mozilla public license (version |v )?2( 0)?
1|mpl-1.1|mozilla public|mozilla public license (version |v )?1 1
1|mpl-1.0|mozilla public|mozilla public license (version |v )?1 0
2|mpl|mozilla public|mozilla public license
1|mpl-2.0|mpl 2|mpl 2( 0)?
1|epl-2.0|eclipse public|eclipse public license (version |v )?2( 0)?
1|epl-1.0|eclipse public|eclipse public license (version |v )?1( 0)?
2|epl|eclipse public|eclipse public license
2|edl|eclipse distribution|eclipse distribution license
1|cddl-1.1|common development|common development and distribution license ~1 1
1|cddl-1.0|common development|common development and distribution license ~1 0
2|cddl|common development|common development and distribution license
2|cpl|common public|common public license
2|ipl|ibm public|ibm public license
1|eupl-1.2|european union public|european union public licen[cs]e ~1 2
1|eupl-1.1|european union public|european union public licen[cs]e ~1 1
2|eupl|european union public|european union public licen[cs]e
2|osl|open software license|open software license
2|afl|academic free|academic free license
2|artistic|artistic license|artistic license
1|artistic-2.0|artistic license|artistic license 2( 0)?
1|artistic-1.0|artistic license|artistic license 1( 0)?
1|perl|same terms as perl|under the same terms as perl( itself)?
0|unlicense|released into the public domain|this is free and unencumbered software released into the public domain
2|unlicense|unlicense|(the )?unlicense
0|wtfpl|what the fuck|do what the fuck you want to( public license)?
2|wtfpl|wtfpl|wtfpl
0|zlib|altered source versions|altered source versions must be plainly marked as such
2|zlib|zlib|zlib( libpng)? license
2|libpng|libpng|libpng license
0|bsl-1.0|boost software|boost software license version 1 0
2|bsl|boost software|boost software license
0|ms-pl|microsoft public|microsoft public license
0|ms-rl|microsoft reciprocal|microsoft reciprocal license
2|psf|python software foundation|python software foundation license( version 2)?
2|python|python license|python license
2|ruby|ruby license|ruby license
2|php|php license|php license( version 3 0[01])?
2|postgresql|postgresql license|postgresql license
2|openssl|openssl license|openssl license
2|curl|curl license|curl license
2|vim|vim license|vim license
2|ncsa|ncsa open source|(university of illinois )?ncsa open source license
2|w3c|w3c software|w3c software( notice and)? license
2|unicode|unicode|unicode (terms of use|license agreement)
2|ofl-1.1|open font|(sil )?open font license( version)?( 1 1)?
2|lppl|latex project public|latex project public license
2|cecill|cecill|cecill( b| c)?( license)?
2|mulan|mulan|mulan (permissive software|psl) license
2|upl|universal permissive|universal permissive license
2|json|json license|json license
2|beerware|beer|beer ?ware( license)?
2|sleepycat|sleepycat|sleepycat license
2|qpl|q public|q public license
2|ecl|educational community|educational community license
2|blueoak|blue oak|blue oak model license
2|elastic|elastic license|elastic license( 2 0)?
2|sspl|server side public|server side public license
2|busl|business source|business source license( 1 1)?
2|polyform|polyform|polyform (noncommercial|small business|strict|shield|perimeter) license
2|commons-clause|commons clause|commons clause( license)?
2|odbl|open database license|open database license
2|odc-by|open data commons|open data commons attribution license
2|pddl|public domain dedication and|public domain dedication and license
2|ogl-uk|open government|open government licen[cs]e
2|cdla|community data license|community data license agreement
2|openrail|openrail|(creativeml |bigscience )?openrail( m)?( license)?
2|llama|llama|llama [234] community license
0|cc0-1.0|cc0|cc0( 1 0)?( universal)?
0|cc0-1.0|public domain dedication|public domain dedication
2|cc|creative commons|creative commons( licen[cs]ed?)?
3|public-domain|public domain|(in|into|under) the public domain
3|proprietary|all rights reserved|all rights reserved
3|proprietary|unauthorized|unauthorized (copying|reproduction|distribution|use) ~is (strictly )?prohibited
3|proprietary|confidential|proprietary and confidential
3|no-commercial-use|commercial use only|for non ?commercial use only
3|copyright-notice|copyright|copyright (c )?(19|20)[0-9][0-9]
3|unknown-license|licensed under|licensed under
3|unknown-license|license agreement|(end user )?license agreement
""".strip()

#: The GNU family: label, full name, short name, versions.
GNU = (("gpl", "general public license", "gpl", ("1", "2", "3")),
       ("lgpl", "(lesser|library) general public license", "lgpl", ("2", "2 1", "3")),
       ("agpl", "affero general public license", "agpl", ("1", "3")))
#: How the notices allow later versions, after "or".
LATER = "(at your option )?(any )?later( version)?"
#: Creative Commons elements: label, short form, names in full.
CREATIVE_COMMONS = (("by", "by", "attribution"),
                    ("by-sa", "by sa", "attribution share ?alike"),
                    ("by-nd", "by nd", "attribution no ?deriv(ative)?s?( works)?"),
                    ("by-nc", "by nc", "attribution non ?commercial"),
                    ("by-nc-sa", "by nc sa", "attribution non ?commercial share ?alike"),
                    ("by-nc-nd", "by nc nd", "attribution non ?commercial no ?deriv(ative)?s?( works)?"))
CC_VERSIONS = ("1 0", "2 0", "2 5", "3 0", "4 0")


def family_rules() -> list[Rule]:
    """Rules for licences that differ by version and element only."""
    rules = []
    for label, name, short, versions in GNU:
        for v in versions:
            dotted = v.replace(" ", ".")
            tail = "( 0)?(?! [0-9] )" if " " not in v else ""  # version 2 isn't the start of 2.1
            rules += [Rule(0, f"{label}-{dotted}+", "general public license",
                           f"(you can redistribute it and or modify it under the terms of the )?(gnu )?{name}"
                           f"( as published by the free software foundation)? ~(version |v ?){v}{tail}"
                           f" ~or {LATER}"),
                      Rule(1, f"{label}-{dotted}", "general public license",
                           f"(gnu )?{name} (as published by the free software foundation )?"
                           f"(either )?(version |v ?)?{v}{tail}"),
                      Rule(1, f"{label}-{dotted}", short, f"(gnu )?{short} ?(version |v ?)?{v}{tail}( only)?"),
                      Rule(1, f"{label}-{dotted}+", short, f"(gnu )?{short} ?(version |v ?)?{v}{tail} or {LATER}")]
    for label, short, name in CREATIVE_COMMONS:
        rules += [Rule(2, f"cc-{label}", "cc", f"cc {short}"),
                  Rule(2, f"cc-{label}", "creative commons", f"creative commons {name}")]
        for v in CC_VERSIONS:
            dotted = v.replace(" ", ".")
            rules += [Rule(1, f"cc-{label}-{dotted}", "cc", f"cc {short} {v}"),
                      Rule(1, f"cc-{label}-{dotted}", "creative commons",
                           f"creative commons {name} {v}( international| unported| generic)?( license)?"),
                      Rule(0, f"cc-{label}-{dotted}", "creativecommons",
                           f"creativecommons org licenses {short} {v}")]
    return rules


def all_rules() -> list[Rule]:
    written = [Rule(int(level), label, keyword, pattern) for level, label, keyword, pattern in
               (line.split("|", 3) for line in WRITTEN.splitlines())]
    return written + family_rules()
