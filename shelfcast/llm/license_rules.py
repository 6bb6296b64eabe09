"""Detection rules for public licenses and rights statements, listed in tie-breaking order.

Patterns match whole words in normalized text: lowercased, with ASCII punctuation and whitespace
collapsed to single spaces ("CC BY-NC 4.0" becomes "cc by nc 4 0"). Every match must contain the
rule's keyword. Labels are lowercase SPDX identifiers, or the license family if no version is given.
"""

from typing import NamedTuple

# Priorities, lowest first: mention, license name, versioned name, and SPDX tag/URL/license text.
HINT, NAME, VERSIONED, CERTAIN = 1, 2, 3, 4
CONFIDENCE = {HINT: 0.4, NAME: 0.7, VERSIONED: 0.9, CERTAIN: 1.0}


class Rule(NamedTuple):
    """A regex `pattern` applied to texts containing `keyword`. `base` rules are never suppressed."""

    label: str
    priority: int
    keyword: str
    pattern: str
    base: bool = False


LICENSE_WORD = "licen[sc]e"
VERSION_PREFIX = "(?:version |ver |v |v)?"
GNU = "(?:gnu )?"
GPL = f"general public {LICENSE_WORD}"
LESSER = "(?:lesser|library)"
FSF = "as published by the free software foundation"
LATER = "or (?:at your option )?(?:any )?later(?: version)?"
TAG = "spdx license identifier"
CC = "creative commons"
NC = "non ?commercial"
ND = "no ?deriv(?:s|atives|ative works)"
SA = "share ?alike"
OFFERED = "(?:licen[sc]ed|released|distributed|available|provided)"
UNDER = f"{OFFERED} under (?:the terms of )?(?:the |an? )?"


def _word_gap(max_words: int) -> str:
    """Return a regex matching a space, optionally preceded by up to `max_words` words."""
    return f"(?: [^ ]++){{0,{max_words}}}? "


BSD_OPENING = "redistribution and use in source and binary forms with or without modification are permitted"
MIT_OPENING = (
    "permission is hereby granted free of charge to any person obtaining a copy"
)
ISC_OPENING = (
    "permission to use copy modify and (?:or )?distribute this software for any purpose"
)

BASE_RULES = [
    Rule("mit", NAME, "mit", "mit license", base=True),
    Rule("apache", NAME, "apache", "apache license", base=True),
    Rule("gpl", NAME, "general", "general public license", base=True),
]

# (label, keyword, pattern) for the opening phrases of license texts and standard notices.
LICENSE_TEXT_PATTERNS = [
    ("mit", "hereby", f"{MIT_OPENING} of this software"),
    ("ofl-1.1", "font", f"{MIT_OPENING} of the font software"),
    ("unicode", "unicode", f"{MIT_OPENING} of (?:the )?unicode data files"),
    (
        "bsl-1.0",
        "organization",
        "free of charge to any person or organization obtaining a copy",
    ),
    (
        "isc",
        "fee",
        f"{ISC_OPENING} with or without fee is hereby granted provided that",
    ),
    (
        "0bsd",
        "fee",
        f"{ISC_OPENING} with or without fee is hereby granted the software is",
    ),
    (
        "hpnd",
        "fee",
        "and its documentation for any purpose and without fee is hereby granted",
    ),
    (
        "bsd-4-clause",
        "advertising",
        f"{BSD_OPENING}{_word_gap(90)}all advertising materials",
    ),
    (
        "bsd-3-clause",
        "endorse",
        f"{BSD_OPENING}{_word_gap(110)}to endorse or promote products",
    ),
    (
        "bsd-2-clause",
        "redistribution",
        f"{BSD_OPENING}{_word_gap(60)}redistributions in binary form",
    ),
    ("bsd", "redistribution", BSD_OPENING),
    (
        "apache-2.0",
        "compliance",
        "you may not use this file except in compliance with the license",
    ),
    (
        "apache-2.0",
        "asf",
        "licensed to the apache software foundation asf under one or more",
    ),
    (
        "apache-1.1",
        "apache",
        "includes software developed by the apache software foundation",
    ),
    (
        "agpl-3.0-or-later",
        "affero",
        f"affero {GPL} {FSF} either version 3 of the {LICENSE_WORD} {LATER}",
    ),
    (
        "lgpl-3.0-or-later",
        "lesser",
        f"lesser {GPL} {FSF} either version 3 of the {LICENSE_WORD} {LATER}",
    ),
    (
        "lgpl-2.1-or-later",
        "lesser",
        f"lesser {GPL} {FSF} either version 2 1 of the {LICENSE_WORD} {LATER}",
    ),
    (
        "lgpl-2.0-or-later",
        "library",
        f"library {GPL} {FSF} either version 2 of the {LICENSE_WORD} {LATER}",
    ),
    (
        "gpl-3.0-or-later",
        "foundation",
        f"{GPL} {FSF} either version 3 (?:of the {LICENSE_WORD} )?{LATER}",
    ),
    (
        "gpl-2.0-or-later",
        "foundation",
        f"{GPL} {FSF} either version 2 (?:of the {LICENSE_WORD} )?{LATER}",
    ),
    (
        "gpl-1.0-or-later",
        "foundation",
        f"{GPL} {FSF} either version 1 (?:of the {LICENSE_WORD} )?{LATER}",
    ),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "cc0-1.0",
        "waived",
        "has waived all copyright and related or neighbou?ring rights",
    ),
    (
        "cc0-1.0",
        "dedicated",
        "dedicated all copyright and related and neighbou?ring rights",
    ),
    ("json", "evil", "the software shall be used for good not evil"),
    ("beerware", "beer", "you can buy me a beer in return"),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    (
        "fsfap",
        "royalty",
        "without modification are permitted in any medium without royalty",
    ),
    (
        "fsful",
        "unlimited",
        "free software foundation gives unlimited permission to copy",
    ),
    ("openssl", "openssl", "includes software developed by the openssl project"),
    (
        "postgresql",
        "agreement",
        "without fee and without a written agreement is hereby granted",
    ),
    (
        "x11",
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    ("ncsa", "deal", "to deal with the software without restriction"),
    ("artistic-1.0-perl", "perl", "under the same terms as perl itself"),
    ("php", "php", "this product includes php software freely available"),
    (
        "fair",
        "instrument",
        "usage of the works is permitted provided that this instrument",
    ),
    ("cc-pdm-1.0", "restrictions", "free of known restrictions under copyright law"),
]

# URLs where licenses are published.
URL_PATTERNS = [
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("apache-1.1", "apache", "apache org licenses license 1 1"),
    ("mit", "opensource", "opensource org licenses? mit"),
    ("isc", "opensource", "opensource org licenses? isc"),
    ("bsd-2-clause", "opensource", "opensource org licenses? bsd 2 clause"),
    ("bsd-3-clause", "opensource", "opensource org licenses? bsd 3 clause"),
    ("agpl-3.0", "gnu", "gnu org licenses agpl(?: 3 0)?"),
    ("lgpl-3.0", "gnu", "gnu org licenses lgpl 3 0"),
    ("lgpl-2.1", "gnu", "gnu org licenses (?:old licenses )?lgpl 2 1"),
    ("gpl-3.0", "gnu", "gnu org licenses gpl 3 0"),
    ("gpl-2.0", "gnu", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gfdl", "gnu", "gnu org (?:licenses|copyleft) fdl"),
    ("mpl-2.0", "mozilla", "mozilla org (?:en us )?mpl 2 0"),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ("bsl-1.0", "boost", "boost org license 1 0"),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero 1 0"),
    ("cc-pdm-1.0", "creativecommons", "creativecommons org publicdomain mark 1 0"),
    ("odbl-1.0", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by-1.0", "opendatacommons", "opendatacommons org licenses by"),
    ("pddl-1.0", "opendatacommons", "opendatacommons org licenses pddl"),
    ("ofl", "sil", "scripts sil org ofl"),
    ("lppl", "lppl", "latex project org lppl"),
    ("unlicense", "unlicense", "unlicense org"),
    ("wtfpl", "wtfpl", "wtfpl net"),
]

# Versioned license names, and licenses that have only one version.
VERSIONED_NAME_PATTERNS = [
    (
        "apache-2.0",
        "apache",
        f"apache (?:software |public )?(?:{LICENSE_WORD} )?{VERSION_PREFIX}2 0(?: {LICENSE_WORD})?",
    ),
    (
        "apache-2.0",
        "apache",
        f"apache (?:{LICENSE_WORD} {VERSION_PREFIX}2|{VERSION_PREFIX}2 {LICENSE_WORD})",
    ),
    ("apache-2.0", "asl", f"asl {VERSION_PREFIX}2 0"),
    (
        "apache-1.1",
        "apache",
        f"apache (?:software )?{LICENSE_WORD} {VERSION_PREFIX}1 1",
    ),
    (
        "apache-1.0",
        "apache",
        f"apache (?:software )?{LICENSE_WORD} {VERSION_PREFIX}1 0",
    ),
    (
        "agpl-3.0-or-later",
        "affero",
        f"{GNU}affero {GPL} {VERSION_PREFIX}3(?: 0)? {LATER}",
    ),
    ("agpl-3.0-or-later", "agpl", f"agpl {VERSION_PREFIX}3(?: 0)? {LATER}"),
    ("agpl-3.0", "affero", f"{GNU}affero (?:{GPL}|gpl) {VERSION_PREFIX}3(?: 0)?"),
    ("agpl-3.0", "agpl", f"agpl {VERSION_PREFIX}3(?: 0)?"),
    ("agpl-3.0", "agplv3", "agplv3"),
    ("agpl-1.0", "affero", f"affero {GPL} {VERSION_PREFIX}1(?: 0)?"),
    (
        "lgpl-3.0-or-later",
        "lesser",
        f"{GNU}lesser {GPL} {VERSION_PREFIX}3(?: 0)? {LATER}",
    ),
    ("lgpl-3.0-or-later", "lgpl", f"lgpl {VERSION_PREFIX}3(?: 0)? {LATER}"),
    ("lgpl-2.1-or-later", "lesser", f"{GNU}lesser {GPL} {VERSION_PREFIX}2 1 {LATER}"),
    ("lgpl-2.1-or-later", "lgpl", f"lgpl {VERSION_PREFIX}2 1 {LATER}"),
    (
        "lgpl-2.0-or-later",
        "general",
        f"{GNU}{LESSER} {GPL} {VERSION_PREFIX}2(?: 0)? {LATER}",
    ),
    ("lgpl-3.0", "lesser", f"{GNU}lesser (?:{GPL}|gpl) {VERSION_PREFIX}3(?: 0)?"),
    ("lgpl-3.0", "lgpl", f"lgpl {VERSION_PREFIX}3(?: 0)?"),
    ("lgpl-3.0", "lgplv3", "lgplv3"),
    ("lgpl-2.1", "lesser", f"{GNU}lesser (?:{GPL}|gpl) {VERSION_PREFIX}2 1"),
    ("lgpl-2.1", "lgpl", f"lgpl {VERSION_PREFIX}2 1"),
    ("lgpl-2.1", "lgplv2", "lgplv2 1"),
    ("lgpl-2.0", "general", f"{GNU}{LESSER} {GPL} {VERSION_PREFIX}2(?: 0)?"),
    ("lgpl-2.0", "lgpl", f"lgpl {VERSION_PREFIX}2(?: 0)?"),
    ("lgpl-2.0", "lgplv2", "lgplv2"),
    ("gpl-3.0-or-later", "general", f"{GNU}{GPL} {VERSION_PREFIX}3(?: 0)? {LATER}"),
    ("gpl-3.0-or-later", "gpl", f"gpl {VERSION_PREFIX}3(?: 0)? {LATER}"),
    ("gpl-3.0-or-later", "gplv3", f"gplv3 {LATER}"),
    ("gpl-2.0-or-later", "general", f"{GNU}{GPL} {VERSION_PREFIX}2(?: 0)? {LATER}"),
    ("gpl-2.0-or-later", "gpl", f"gpl {VERSION_PREFIX}2(?: 0)? {LATER}"),
    ("gpl-2.0-or-later", "gplv2", f"gplv2 {LATER}"),
    ("gpl-3.0", "general", f"{GNU}{GPL} (?:gpl |{FSF} )?{VERSION_PREFIX}3(?: 0)?"),
    ("gpl-3.0", "general", f"version 3 of the gnu {GPL}"),
    ("gpl-3.0", "gpl", f"gpl {VERSION_PREFIX}3(?: 0)?"),
    ("gpl-3.0", "gplv3", "gplv3"),
    ("gpl-3.0", "gpl3", "gpl3"),
    ("gpl-2.0", "general", f"{GNU}{GPL} (?:gpl |{FSF} )?{VERSION_PREFIX}2(?: 0)?"),
    ("gpl-2.0", "general", f"version 2 of the gnu {GPL}"),
    ("gpl-2.0", "gpl", f"gpl {VERSION_PREFIX}2(?: 0)?"),
    ("gpl-2.0", "gplv2", "gplv2"),
    ("gpl-2.0", "gpl2", "gpl2"),
    ("gpl-1.0", "general", f"{GNU}{GPL} (?:version |v ?)1(?: 0)?"),
    (
        "gfdl-1.3",
        "documentation",
        f"{GNU}free documentation {LICENSE_WORD} {VERSION_PREFIX}1 3",
    ),
    (
        "gfdl-1.2",
        "documentation",
        f"{GNU}free documentation {LICENSE_WORD} {VERSION_PREFIX}1 2",
    ),
    (
        "gfdl-1.1",
        "documentation",
        f"{GNU}free documentation {LICENSE_WORD} {VERSION_PREFIX}1 1",
    ),
    ("bsd-4-clause", "bsd", "bsd (?:4|four) clause|(?:4|four) clause bsd"),
    ("bsd-4-clause", "bsd", f"(?:original|old) bsd {LICENSE_WORD}"),
    ("bsd-3-clause-clear", "bsd", f"bsd 3 clause clear|clear bsd {LICENSE_WORD}"),
    ("bsd-3-clause", "bsd", "bsd (?:3|three) clause|(?:3|three) clause bsd"),
    ("bsd-3-clause", "bsd", f"(?:new|modified|revised) bsd {LICENSE_WORD}"),
    ("bsd-2-clause-patent", "bsd", "bsd 2 clause (?:plus )?patent"),
    ("bsd-2-clause", "bsd", "bsd (?:2|two) clause|(?:2|two) clause bsd"),
    ("bsd-2-clause", "bsd", f"simplified bsd {LICENSE_WORD}"),
    ("bsd-2-clause", "freebsd", f"freebsd {LICENSE_WORD}"),
    ("bsd-1-clause", "bsd", "bsd (?:1|one) clause"),
    ("0bsd", "bsd", "bsd zero clause|zero clause bsd"),
    ("0bsd", "0bsd", "0bsd"),
    ("mit-0", "mit", f"mit (?:no attribution|0 {LICENSE_WORD})"),
    ("mpl-2.0", "mozilla", f"mozilla public {LICENSE_WORD} {VERSION_PREFIX}2(?: 0)?"),
    ("mpl-2.0", "mpl", f"mpl {VERSION_PREFIX}2(?: 0)?"),
    ("mpl-1.1", "mozilla", f"mozilla public {LICENSE_WORD} {VERSION_PREFIX}1 1"),
    ("mpl-1.1", "mpl", f"mpl {VERSION_PREFIX}1 1"),
    ("mpl-1.0", "mozilla", f"mozilla public {LICENSE_WORD} {VERSION_PREFIX}1 0"),
    ("npl-1.1", "netscape", f"netscape public {LICENSE_WORD} {VERSION_PREFIX}1 1"),
    ("epl-2.0", "eclipse", f"eclipse public {LICENSE_WORD} {VERSION_PREFIX}2(?: 0)?"),
    ("epl-2.0", "epl", f"epl {VERSION_PREFIX}2 0"),
    ("epl-1.0", "eclipse", f"eclipse public {LICENSE_WORD} {VERSION_PREFIX}1(?: 0)?"),
    ("epl-1.0", "epl", f"epl {VERSION_PREFIX}1 0"),
    ("bsd-3-clause", "eclipse", f"eclipse distribution {LICENSE_WORD}"),
    (
        "cddl-1.1",
        "distribution",
        f"common development and distribution {LICENSE_WORD} (?:cddl )?{VERSION_PREFIX}1 1",
    ),
    ("cddl-1.1", "cddl", f"cddl {VERSION_PREFIX}1 1"),
    (
        "cddl-1.0",
        "distribution",
        f"common development and distribution {LICENSE_WORD} (?:cddl )?{VERSION_PREFIX}1 0",
    ),
    ("cddl-1.0", "cddl", f"cddl {VERSION_PREFIX}1 0"),
    (
        "eupl-1.2",
        "european",
        f"european union public {LICENSE_WORD} (?:eupl )?{VERSION_PREFIX}1 2",
    ),
    ("eupl-1.2", "eupl", f"eupl {VERSION_PREFIX}1 2"),
    (
        "eupl-1.1",
        "european",
        f"european union public {LICENSE_WORD} (?:eupl )?{VERSION_PREFIX}1 1",
    ),
    ("eupl-1.1", "eupl", f"eupl {VERSION_PREFIX}1 1"),
    ("artistic-2.0", "artistic", f"artistic (?:{LICENSE_WORD} )?{VERSION_PREFIX}2 0"),
    ("artistic-1.0", "artistic", f"artistic (?:{LICENSE_WORD} )?{VERSION_PREFIX}1 0"),
    ("clartistic", "clarified", f"clarified artistic {LICENSE_WORD}"),
    (
        "afl-3.0",
        "academic",
        f"academic free {LICENSE_WORD} (?:afl )?{VERSION_PREFIX}3 0",
    ),
    (
        "afl-2.1",
        "academic",
        f"academic free {LICENSE_WORD} (?:afl )?{VERSION_PREFIX}2 1",
    ),
    (
        "osl-3.0",
        "software",
        f"open software {LICENSE_WORD} (?:osl )?{VERSION_PREFIX}3 0",
    ),
    (
        "osl-2.1",
        "software",
        f"open software {LICENSE_WORD} (?:osl )?{VERSION_PREFIX}2 1",
    ),
    (
        "ecl-2.0",
        "educational",
        f"educational community {LICENSE_WORD} {VERSION_PREFIX}2 0",
    ),
    ("cecill-2.1", "cecill", f"cecill (?:{LICENSE_WORD} )?{VERSION_PREFIX}2 1"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    (
        "lppl-1.3c",
        "latex",
        f"latex project public {LICENSE_WORD} (?:either )?{VERSION_PREFIX}1 3c",
    ),
    (
        "ofl-1.1",
        "font",
        f"(?:sil )?open font {LICENSE_WORD} (?:ofl )?{VERSION_PREFIX}1 1",
    ),
    ("ofl-1.1", "ofl", f"ofl {VERSION_PREFIX}1 1"),
    (
        "php-3.01",
        "php",
        f"php {LICENSE_WORD} {VERSION_PREFIX}3 01|version 3 01 of the php {LICENSE_WORD}",
    ),
    (
        "psf-2.0",
        "python",
        f"python software foundation {LICENSE_WORD} {VERSION_PREFIX}2",
    ),
    ("zpl-2.1", "zope", f"zope public {LICENSE_WORD} (?:zpl )?{VERSION_PREFIX}2 1"),
    ("apsl-2.0", "apple", f"apple public source {LICENSE_WORD} {VERSION_PREFIX}2 0"),
    ("oldap-2.8", "openldap", f"openldap public {LICENSE_WORD} {VERSION_PREFIX}2 8"),
    (
        "mulanpsl-2.0",
        "mulan",
        f"mulan (?:psl|permissive software {LICENSE_WORD}) {VERSION_PREFIX}2",
    ),
    ("elastic-2.0", "elastic", f"elastic {LICENSE_WORD} {VERSION_PREFIX}2(?: 0)?"),
    ("busl-1.1", "business", f"business source {LICENSE_WORD} {VERSION_PREFIX}1 1"),
    ("bsl-1.0", "boost", f"boost software {LICENSE_WORD}"),
    ("sspl-1.0", "server", f"server side public {LICENSE_WORD}"),
    ("upl-1.0", "permissive", f"universal permissive {LICENSE_WORD}"),
    ("blueoak-1.0.0", "oak", f"blue oak model {LICENSE_WORD}"),
    ("cpl-1.0", "common", f"common public {LICENSE_WORD}"),
    ("cpal-1.0", "attribution", f"common public attribution {LICENSE_WORD}"),
    ("ipl-1.0", "ibm", f"ibm public {LICENSE_WORD}"),
    ("qpl-1.0", "q", f"q public {LICENSE_WORD}"),
    ("spl-1.0", "sun", f"sun public {LICENSE_WORD}"),
    ("ms-pl", "microsoft", f"microsoft public {LICENSE_WORD}"),
    ("ms-rl", "microsoft", f"microsoft reciprocal {LICENSE_WORD}"),
    ("nasa-1.3", "nasa", "nasa open source agreement"),
    (
        "cc0-1.0",
        "cc0",
        f"(?:{CC} )?cc0(?: 1 0)?(?: universal)?(?: public domain dedication)?",
    ),
    ("cc0-1.0", "zero", f"(?:{CC}|cc) zero"),
    ("cc-pdm-1.0", "mark", "public domain mark"),
    ("odbl-1.0", "database", f"open database {LICENSE_WORD}"),
    ("odbl-1.0", "odbl", "odbl"),
    ("odc-by-1.0", "commons", f"open data commons attribution {LICENSE_WORD}"),
    ("odc-by-1.0", "odc", "odc by"),
    ("pddl-1.0", "dedication", f"public domain dedication (?:and )?{LICENSE_WORD}"),
    ("cdla-permissive-2.0", "cdla", f"cdla permissive {VERSION_PREFIX}2 0"),
    ("cdla-permissive-1.0", "cdla", f"cdla permissive {VERSION_PREFIX}1 0"),
    ("cdla-sharing-1.0", "cdla", "cdla sharing"),
    (
        "ogl-uk-3.0",
        "government",
        f"open government {LICENSE_WORD} {VERSION_PREFIX}3(?: 0)?",
    ),
    (
        "ogl-uk-2.0",
        "government",
        f"open government {LICENSE_WORD} {VERSION_PREFIX}2(?: 0)?",
    ),
    ("ogl-canada-2.0", "canada", f"open government {LICENSE_WORD} canada"),
    (
        "etalab-2.0",
        "ouverte",
        f"licence ouverte (?:open licence |etalab )?{VERSION_PREFIX}2 0",
    ),
    (
        "dl-de-by-2.0",
        "datenlizenz",
        f"datenlizenz deutschland{_word_gap(1)}namensnennung",
    ),
    ("dl-de-zero-2.0", "datenlizenz", f"datenlizenz deutschland{_word_gap(1)}zero"),
    ("polyform-noncommercial-1.0.0", "polyform", f"polyform {NC}"),
    ("polyform-small-business-1.0.0", "polyform", "polyform small business"),
    ("classpath-exception-2.0", "classpath", "classpath exception"),
    ("gcc-exception-3.1", "gcc", "gcc runtime library exception"),
    ("llvm-exception", "llvm", "llvm exceptions?"),
]

# License names without a version.
NAME_PATTERNS = [
    ("mit", "mit", f"mit (?:style |expat |x11 )?{LICENSE_WORD}d?"),
    ("mit", "mit", f"{UNDER}mit"),
    ("mit", "mit", "(?:licen[sc]e|licencia) mit"),
    ("mit", "lizenz", "unter der mit lizenz"),
    ("mit", "expat", f"expat {LICENSE_WORD}"),
    ("x11", "x11", f"x11 {LICENSE_WORD}"),
    ("apache", "apache", f"apache (?:software |public )?{LICENSE_WORD}d?"),
    ("apache", "apache", "(?:licen[sc]e|licencia) apache|apache lizenz"),
    ("agpl", "affero", f"{GNU}affero (?:{GPL}|gpl)"),
    ("agpl", "agpl", f"gnu agpl|agpl {LICENSE_WORD}d?|{UNDER}agpl"),
    ("lgpl", "general", f"{GNU}{LESSER} {GPL}"),
    ("lgpl", "lgpl", f"gnu lgpl|lgpl {LICENSE_WORD}d?|{UNDER}lgpl"),
    ("gpl", "general", f"{GNU}{GPL}"),
    ("gpl", "gpl", f"gnu gpl|gpl {LICENSE_WORD}d?|{UNDER}gpl"),
    ("gpl", "gnu", f"gnu public {LICENSE_WORD}"),
    ("gpl", "publique", "licence publique générale gnu"),
    ("gpl", "licencia", "licencia pública general (?:de )?gnu"),
    ("gfdl", "documentation", f"{GNU}free documentation {LICENSE_WORD}"),
    ("gfdl", "dokumentation", "gnu lizenz für freie dokumentation"),
    ("gfdl", "gfdl", "gfdl"),
    ("bsd", "bsd", f"bsd (?:style |like )?{LICENSE_WORD}d?|{UNDER}bsd"),
    ("isc", "isc", f"isc {LICENSE_WORD}d?|{UNDER}isc"),
    ("mpl", "mozilla", f"mozilla public {LICENSE_WORD}"),
    ("npl", "netscape", f"netscape public {LICENSE_WORD}"),
    ("epl", "eclipse", f"eclipse public {LICENSE_WORD}"),
    ("cddl", "distribution", f"common development and distribution {LICENSE_WORD}"),
    ("eupl", "european", f"european union public {LICENSE_WORD}"),
    ("artistic", "artistic", f"{UNDER}(?:perl )?artistic {LICENSE_WORD}"),
    ("afl", "academic", f"academic free {LICENSE_WORD}"),
    ("osl", "software", f"open software {LICENSE_WORD}"),
    ("ecl", "educational", f"educational community {LICENSE_WORD}"),
    ("cecill", "cecill", "cecill"),
    ("lppl", "latex", f"latex project public {LICENSE_WORD}"),
    ("ofl", "font", f"(?:sil )?open font {LICENSE_WORD}"),
    ("php", "php", f"php {LICENSE_WORD}"),
    ("psf", "python", f"python software foundation {LICENSE_WORD}"),
    ("ruby", "ruby", f"ruby (?:s )?{LICENSE_WORD}"),
    ("vim", "vim", f"vim {LICENSE_WORD}"),
    ("zlib", "zlib", f"zlib (?:libpng )?{LICENSE_WORD}"),
    ("libpng", "libpng", f"libpng {LICENSE_WORD}"),
    ("zpl", "zope", f"zope public {LICENSE_WORD}"),
    ("apsl", "apple", f"apple public source {LICENSE_WORD}"),
    ("openssl", "openssl", f"openssl {LICENSE_WORD}"),
    ("postgresql", "postgresql", f"postgresql {LICENSE_WORD}"),
    ("ncsa", "ncsa", f"ncsa (?:open source )?{LICENSE_WORD}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software|document) (?:and document )?(?:notice and )?{LICENSE_WORD}",
    ),
    ("unicode", "unicode", f"unicode (?:inc )?{LICENSE_WORD}"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{LICENSE_WORD}"),
    ("ftl", "freetype", f"freetype (?:project )?{LICENSE_WORD}"),
    ("imagemagick", "imagemagick", f"imagemagick {LICENSE_WORD}"),
    ("rpl", "reciprocal", f"reciprocal public {LICENSE_WORD}"),
    ("cpol", "project", f"code project open {LICENSE_WORD}"),
    ("opl", "publication", f"open publication {LICENSE_WORD}"),
    ("lal", "art", f"free art {LICENSE_WORD}|licence art libre"),
    ("hippocratic", "hippocratic", f"hippocratic {LICENSE_WORD}"),
    ("openrail", "openrail", "openrail(?: m)?"),
    ("openrail", "rail", "open rail m"),
    ("commons-clause", "clause", "commons clause"),
    ("unlicense", "unlicense", "unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("beerware", "beerware", "beerware"),
    ("ogl", "government", f"open government {LICENSE_WORD}"),
    ("busl", "business", f"business source {LICENSE_WORD}"),
    ("elastic", "elastic", f"elastic {LICENSE_WORD}"),
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated) (?:in|into|to) the public domain",
    ),
    (
        "us-government-work",
        "government",
        "work of the (?:united states|u s|us) government",
    ),
    ("all-rights-reserved", "reserved", "all rights (?:are )?reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "droits", "tous droits r[eé]serv[eé]s"),
    ("all-rights-reserved", "derechos", "todos los derechos reservados"),
    ("all-rights-reserved", "direitos", "todos os direitos reservados"),
    ("all-rights-reserved", "diritti", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    (
        "proprietary",
        "prohibited",
        f"unauthori[sz]ed (?:copying|reproduction){_word_gap(10)}prohibited",
    ),
    ("proprietary", "reproduced", f"no part of this{_word_gap(3)}may be reproduced"),
    ("eula", "agreement", f"end user {LICENSE_WORD} agreement"),
    (
        "no-ai-training",
        "used",
        "not be used (?:to train|for training) (?:ai|machine learning)",
    ),
    (
        "no-ai-training",
        "mining",
        f"text and data mining{_word_gap(4)}(?:prohibited|not permitted)",
    ),
]

# Mentions that only suggest terms of use.
HINT_PATTERNS = [
    ("gpl", "gpl", "gpl"),
    ("lgpl", "lgpl", "lgpl"),
    ("agpl", "agpl", "agpl"),
    ("eupl", "eupl", "eupl"),
    ("cddl", "cddl", "cddl"),
    ("creative-commons", "commons", CC),
    ("creative-commons", "reserved", "some rights reserved"),
    ("public-domain", "domain", "public domain"),
    ("public-domain", "gemeinfrei", "gemeinfrei"),
    ("public-domain", "domaine", "domaine public"),
    ("public-domain", "dominio", "dominio público"),
    ("copyleft", "copyleft", "copyleft"),
    ("copyright-notice", "copyright", "copyright (?:c |© ?)?(?:19|20)[0-9]{2}"),
    ("copyright-notice", "©", "© (?:19|20)[0-9]{2}"),
    (
        "non-commercial",
        "commercial",
        "non commercial (?:use|purposes) only|not for commercial use",
    ),
    ("personal-use", "personal", "for personal use only"),
    ("research-only", "research", "for research (?:use|purposes) only"),
]

# Creative Commons variants (abbreviation -> pattern for the full conditions) and versions.
CC_VARIANTS = {
    "by nc nd": f" {NC} {ND}",
    "by nc sa": f" {NC} {SA}",
    "by nc": f" {NC}",
    "by nd": f" {ND}",
    "by sa": f" {SA}",
    "by": "",
}
CC_VERSIONS = ["4.0", "3.0", "2.5", "2.0", "1.0"]


def _creative_commons_rules() -> list[Rule]:
    rules = []
    for variant, conditions in CC_VARIANTS.items():
        family = f"cc-{variant.replace(' ', '-')}"
        full_name = f"{CC} attribution{conditions}"
        for version in CC_VERSIONS:
            label = f"{family}-{version}"
            version_pattern = version.replace(".", " ")
            url_pattern = f"creativecommons org licenses {variant} {version_pattern}"
            rules += [
                Rule(label, CERTAIN, "creativecommons", url_pattern),
                Rule(
                    label,
                    VERSIONED,
                    "cc",
                    f"cc {variant} {VERSION_PREFIX}{version_pattern}",
                ),
                Rule(
                    label,
                    VERSIONED,
                    "attribution",
                    f"{full_name} (?:{LICENSE_WORD} )?{VERSION_PREFIX}{version_pattern}",
                ),
            ]
        rules += [
            Rule(family, NAME, "cc", f"cc {variant}"),
            Rule(family, NAME, "commons", full_name),
        ]
    return rules


def _spdx_tag_rules(rules: list[Rule]) -> list[Rule]:
    """Build an SPDX tag rule for each license that has a version or a standard text."""
    labels = dict.fromkeys(rule.label for rule in rules if rule.priority >= VERSIONED)
    punct_to_space = str.maketrans("-.", "  ")
    return [
        Rule(label, CERTAIN, "spdx", f"{TAG} {label.translate(punct_to_space)}")
        for label in labels
    ]


def _all_rules() -> tuple[Rule, ...]:
    patterns_by_priority = {
        CERTAIN: LICENSE_TEXT_PATTERNS + URL_PATTERNS,
        VERSIONED: VERSIONED_NAME_PATTERNS,
        NAME: NAME_PATTERNS,
        HINT: HINT_PATTERNS,
    }
    rules = [
        Rule(label, priority, keyword, pattern)
        for priority, patterns in patterns_by_priority.items()
        for label, keyword, pattern in patterns
    ]
    rules += _creative_commons_rules()
    return (*BASE_RULES, *rules, *_spdx_tag_rules(rules))


RULES = _all_rules()
