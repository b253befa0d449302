"""Licence notices in texts, by ordered signature rules written as SQL expressions only.

A text becomes its lower-case words joined by single spaces, so rules need not
care for punctuation, line breaks or case. Rules are regular expressions over
that string, in order of priority. A rule runs only where its keyword occurs,
and only in texts that hold one of a few gate words. A match inside the span of
a match of an earlier rule is suppressed: "gnu lesser general public license"
is not also the plain GPL. Everything happens within a row; nothing is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Phrases that always give their label, wherever their words stand one after another.
PHRASES = {
    "the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# (label, strength, keyword, regular expressions over lower-case words), earlier rules first.
# Every match of a rule's expressions holds its keyword, or else it would not be looked for.
# Strength: 1.0 a grant or identifier, 0.8 a licence's name, 0.5 a hint.
RULES = [
    ("agpl-3", 1.0, "affero", ["gnu affero general public licen[sc]e( as published by the free software foundation)?( either)? v(ersion )?3( 0)?( or (any )?later( version)?)?", "affero gpl v?3( 0)?"]),
    ("agpl-3", 1.0, "agpl", ["(licensed under (the )?)?(gnu )?agpl v?3( 0)?( only| or later)?", "spdx license identifier agpl 3 0( only| or later)?"]),
    ("agpl", 0.8, "affero", ["(gnu )?affero general public licen[sc]e"]),
    ("lgpl-2.1", 1.0, "lesser", ["gnu lesser general public licen[sc]e( as published by the free software foundation)?( either)? v(ersion )?2 1( or (any )?later( version)?)?"]),
    ("lgpl-3", 1.0, "lesser", ["gnu lesser general public licen[sc]e( as published by the free software foundation)?( either)? v(ersion )?3( 0)?( or (any )?later( version)?)?"]),
    ("lgpl-2", 1.0, "library general", ["gnu library general public licen[sc]e( as published by the free software foundation)?( either)? v(ersion )?2( 0)?"]),
    ("lgpl-2.1", 1.0, "lgpl", ["(gnu )?lgpl v?2 1( only| or later)?", "lgplv2 1"]),
    ("lgpl-3", 1.0, "lgpl", ["(gnu )?lgpl v?3( 0)?( only| or later)?", "lgplv3"]),
    ("lgpl", 0.8, "lesser", ["(gnu )?lesser general public licen[sc]e"]),
    ("lgpl", 0.5, "lgpl", ["(gnu )?lgpl"]),
    ("gpl-1", 1.0, "general public", ["gnu general public licen[sc]e( as published by the free software foundation)?( either)? v(ersion )?1( 0)?( or (any )?later( version)?)?"]),
    ("gpl-2", 1.0, "general public", ["gnu general public licen[sc]e( as published by the free software foundation)?( either)? v(ersion )?2( 0)?( or (any )?later( version)?)?", "general public licen[sc]e gpl v(ersion )?2"]),
    ("gpl-3", 1.0, "general public", ["gnu general public licen[sc]e( as published by the free software foundation)?( either)? v(ersion )?3( 0)?( or (any )?later( version)?)?", "general public licen[sc]e gpl v(ersion )?3"]),
    ("gpl-2", 1.0, "gpl", ["(gnu )?gpl v(ersion )?2( 0)?( only| or later)?", "gpl 2( 0)?( only| or later)?", "gplv2"]),
    ("gpl-3", 1.0, "gpl", ["(gnu )?gpl v(ersion )?3( 0)?( only| or later)?", "gpl 3( 0)?( only| or later)?", "gplv3"]),
    ("gpl", 0.8, "general public", ["(gnu )?general public licen[sc]e"]),
    ("gpl", 0.5, "gpl", ["(gnu )?gpl", "gpl licensed"]),
    ("gfdl", 1.0, "free documentation", ["gnu free documentation licen[sc]e( version 1 [123])?( or (any )?later( version)?)?"]),
    ("gfdl", 0.8, "gfdl", ["gfdl( 1 [123])?( only| or later)?"]),
    ("apache-1.1", 1.0, "apache", ["apache software licen[sc]e version 1 1", "apache 1 1", "the apache group for use in the apache http server project"]),
    ("apache-2", 1.0, "apache", ["(licensed under the )?apache licen[sc]e v(ersion )?2( 0)?( the license)?", "apache (software )?licen[sc]e 2 0", "apache 2( 0)?( licen[sc]ed?)?", "apache org licenses license 2 0( txt| html)?"]),
    ("apache-2", 1.0, "asl 2 0", ["asl 2 0"]),
    ("apache", 0.8, "apache", ["apache (software )?licen[sc]e", "apache licensed"]),
    ("mit", 1.0, "permission is hereby granted", ["permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "permission is hereby granted free of charge to any person obtaining a copy of this software"]),
    ("mit", 1.0, " mit ", ["(released|licensed|distributed|available) under (the )?(terms of the )?mit licen[sc]e", "spdx license identifier mit", "opensource org licenses mit( license php)?"]),
    ("mit", 0.8, " mit ", ["(the )?mit (x11 |expat )?licen[sc]e", "mit licensed", "licen[sc]e mit", "mit style licen[sc]e"]),
    ("mit-0", 1.0, "no attribution", ["mit no attribution( licen[sc]e)?"]),
    ("mit-0", 1.0, "mit 0", ["mit 0 licen[sc]e"]),
    ("x11", 0.8, "x11", ["x11 licen[sc]e"]),
    ("x11", 0.8, "x consortium", ["x consortium licen[sc]e"]),
    ("expat", 0.8, "expat", ["expat licen[sc]e"]),
    ("isc", 1.0, "permission to use copy modify", ["permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"]),
    ("isc", 0.8, " isc ", ["(the )?isc licen[sc]e", "isc licensed", "spdx license identifier isc"]),
    ("0bsd", 1.0, "bsd", ["0bsd", "zero clause bsd( licen[sc]e)?", "bsd 0 clause( licen[sc]e)?"]),
    ("bsd-2-clause", 1.0, "bsd", ["bsd 2 clause( licen[sc]e)?", "(2|two) clause bsd( licen[sc]e)?", "simplified bsd licen[sc]e", "freebsd licen[sc]e"]),
    ("bsd-3-clause", 1.0, "bsd", ["bsd 3 clause( licen[sc]e)?", "(3|three) clause bsd( licen[sc]e)?", "(new|modified|revised) bsd licen[sc]e"]),
    ("bsd-4-clause", 1.0, "bsd", ["bsd 4 clause( licen[sc]e)?", "(4|four) clause bsd( licen[sc]e)?", "original bsd licen[sc]e"]),
    ("bsd-3-clause", 1.0, "endorse or promote", ["neither the names? of .{1,120}? nor the names of its contributors may be used to endorse or promote products"]),
    ("bsd-4-clause", 1.0, "advertising materials", ["all advertising materials mentioning features or use of this software must display"]),
    ("bsd", 1.0, "redistribution and use", ["redistribution and use in source and binary forms with or without modification are permitted"]),
    ("bsd", 0.8, "bsd", ["(the )?bsd (style )?licen[sc]e", "bsd licensed", "licen[sc]e bsd"]),
    ("mpl-1.1", 1.0, "mozilla public", ["mozilla public licen[sc]e v(ersion )?1 1"]),
    ("mpl-2", 1.0, "mozilla public", ["mozilla public licen[sc]e v(ersion )?2( 0)?", "mozilla public licen[sc]e 2 0"]),
    ("mpl-2", 1.0, "mpl", ["mpl v?2( 0)?", "mozilla org mpl 2 0", "mozilla org en us mpl 2 0"]),
    ("mpl", 0.8, "mozilla public", ["mozilla public licen[sc]e"]),
    ("epl-1", 1.0, "eclipse", ["eclipse public licen[sc]e v(ersion )?1( 0)?"]),
    ("epl-2", 1.0, "eclipse", ["eclipse public licen[sc]e v(ersion )?2( 0)?", "eclipse org legal epl 2 0"]),
    ("epl", 0.8, "eclipse", ["eclipse public licen[sc]e", "eclipse distribution licen[sc]e"]),
    ("cddl-1", 1.0, "common development", ["common development and distribution licen[sc]e( version)?( 1 [01])?"]),
    ("cddl", 0.8, "cddl", ["cddl( version)?( 1 [01])?"]),
    ("cpl-1", 1.0, "common public", ["common public licen[sc]e( version)?( 1 0)?"]),
    ("cpal-1", 1.0, "common public attribution", ["common public attribution licen[sc]e( version)?( 1 0)?"]),
    ("eupl", 1.0, "european union public", ["european union public licen[sc]e( v(ersion )?1 [012])?"]),
    ("eupl", 0.8, "eupl", ["eupl( v?1 [012])?"]),
    ("bsl-1", 1.0, "boost", ["boost software licen[sc]e( version)?( 1 0)?", "boost org license 1 0 txt"]),
    ("busl-1.1", 1.0, "business source", ["business source licen[sc]e( version)?( 1 1)?"]),
    ("sspl-1", 1.0, "server side public", ["server side public licen[sc]e( v(ersion )?1)?"]),
    ("elastic-2", 1.0, "elastic", ["elastic licen[sc]e( v?2( 0)?)?"]),
    ("zlib", 1.0, "as is without any express", ["this software is provided as is without any express or implied warranty in no event will the authors be held liable"]),
    ("zlib", 0.8, "zlib", ["(the )?zlib( libpng)? licen[sc]e"]),
    ("unlicense", 1.0, "unencumbered", ["this is free and unencumbered software released into the public domain"]),
    ("unlicense", 0.8, "unlicense", ["(the )?unlicense", "unlicense org"]),
    ("wtfpl", 0.8, "wtfpl", ["wtfpl( version 2)?"]),
    ("artistic-1", 1.0, "artistic", ["artistic licen[sc]e( version)? 1 0"]),
    ("artistic-2", 1.0, "artistic", ["artistic licen[sc]e( version)? 2( 0)?"]),
    ("artistic", 0.8, "artistic", ["(the )?artistic licen[sc]e"]),
    ("perl", 0.8, "same terms as perl", ["under the same terms as perl itself"]),
    ("python-2", 1.0, "python", ["python software foundation licen[sc]e( version)?( 2)?"]),
    ("python-2", 1.0, "psf", ["psf licen[sc]e( agreement)?", "psf 2 0"]),
    ("php-3", 1.0, "php", ["php licen[sc]e( version)? 3( 01?)?", "php licen[sc]e"]),
    ("ruby", 0.8, "ruby", ["ruby licen[sc]e", "same licen[sc]e as ruby"]),
    ("postgresql", 1.0, "postgresql", ["(the )?postgresql licen[sc]e"]),
    ("openssl", 1.0, "openssl", ["openssl licen[sc]e", "openssl project for use in the openssl toolkit"]),
    ("ofl-1.1", 1.0, "open font", ["sil open font licen[sc]e( version)?( 1 [01])?", "open font licen[sc]e"]),
    ("lppl", 1.0, "latex project", ["latex project public licen[sc]e( version)?( 1 [0123]c?)?"]),
    ("ms-pl", 1.0, "microsoft", ["microsoft public licen[sc]e( ms pl)?"]),
    ("ms-rl", 1.0, "microsoft", ["microsoft reciprocal licen[sc]e( ms rl)?"]),
    ("afl-3", 1.0, "academic free", ["academic free licen[sc]e( v(ersion )?[123]( [01])?)?"]),
    ("osl-3", 1.0, "open software", ["open software licen[sc]e( v(ersion )?[123]( 0)?)?"]),
    ("ecl-2", 1.0, "educational community", ["educational community licen[sc]e( version)?( [12] 0)?"]),
    ("ncsa", 1.0, "illinois", ["university of illinois( ncsa)? open source licen[sc]e"]),
    ("upl-1", 1.0, "universal permissive", ["universal permissive licen[sc]e( v(ersion )?1 0)?"]),
    ("vim", 0.8, " vim ", ["vim licen[sc]e"]),
    ("beerware", 1.0, "beer", ["the beer ?ware licen[sc]e( revision 42)?"]),
    ("odbl-1", 1.0, "open database", ["open database licen[sc]e( odbl)?( v?1 0)?"]),
    ("odbl-1", 1.0, "odbl", ["odbl( 1 0)?"]),
    ("odc-by-1", 1.0, "open data commons attribution", ["open data commons attribution licen[sc]e( v?1 0)?"]),
    ("pddl-1", 1.0, "open data commons public", ["open data commons public domain dedication( and licen[sc]e)?"]),
    ("ogl-uk", 1.0, "open government", ["open government licen[sc]e( v(ersion )?[123]( 0)?)?"]),
    ("cdla", 1.0, "community data", ["community data licen[sc]e agreement( permissive| sharing)?( v(ersion )?[12] 0)?"]),
    ("cecill", 1.0, "cecill", ["cecill( (b|c|v?2( [01])?))?( free software)?( licen[sc]e)?( agreement)?"]),
    ("mulanpsl-2", 1.0, "mulan", ["mulan permissive software licen[sc]e( v(ersion )?[12])?"]),
    ("blueoak-1", 1.0, "blue oak", ["blue oak model licen[sc]e( 1 0 0)?"]),
    ("ipl-1", 1.0, "ibm public", ["ibm public licen[sc]e( v(ersion )?1 0)?"]),
    ("apsl-2", 1.0, "apple public source", ["apple public source licen[sc]e( v(ersion )?[12] [012])?"]),
    ("spl-1", 1.0, "sun public", ["sun public licen[sc]e( v(ersion )?1 0)?"]),
    ("npl-1", 1.0, "netscape public", ["netscape public licen[sc]e( v(ersion )?1 [01])?"]),
    ("qpl-1", 1.0, "q public", ["q public licen[sc]e( v(ersion )?1 0)?"]),
    ("rpl-1.5", 1.0, "reciprocal public", ["reciprocal public licen[sc]e( v(ersion )?1 [15])?"]),
    ("rpsl-1", 1.0, "realnetworks public", ["realnetworks public source licen[sc]e( v(ersion )?1 0)?"]),
    ("sleepycat", 1.0, "sleepycat", ["(the )?sleepycat licen[sc]e"]),
    ("watcom-1", 1.0, "open watcom", ["sybase open watcom public licen[sc]e( 1 0)?"]),
    ("w3c", 1.0, "w3c", ["w3c (software|document)( notice)?( and document)? licen[sc]e"]),
    ("zpl-2", 1.0, "zope public", ["zope public licen[sc]e( v(ersion )?[12] [01])?"]),
    ("curl", 1.0, "curl", ["curl licen[sc]e"]),
    ("ftl", 1.0, "freetype", ["freetype (project )?licen[sc]e"]),
    ("ijg", 1.0, "independent jpeg", ["independent jpeg group licen[sc]e"]),
    ("ijg", 1.0, "independent jpeg", ["based in part on the work of the independent jpeg group"]),
    ("libpng-2", 1.0, "libpng", ["libpng licen[sc]e( version 2)?"]),
    ("imagemagick", 1.0, "imagemagick", ["imagemagick licen[sc]e"]),
    ("info-zip", 1.0, "info zip", ["info zip licen[sc]e"]),
    ("tcl", 1.0, "tcl", ["tcl( tk)? licen[sc]e"]),
    ("unicode", 1.0, "unicode", ["unicode licen[sc]e( v3| agreement)?"]),
    ("icu", 1.0, " icu ", ["icu licen[sc]e"]),
    ("hpnd", 1.0, "historical permission", ["historical permission notice and disclaimer"]),
    ("catosl-1.1", 1.0, "computer associates", ["computer associates trusted open source licen[sc]e( 1 1)?"]),
    ("intel", 1.0, "intel", ["intel open source licen[sc]e"]),
    ("lpl-1", 1.0, "lucent public", ["lucent public licen[sc]e( v(ersion )?1 0?[02])?"]),
    ("nasa-1.3", 1.0, "nasa", ["nasa open source agreement( 1 3)?"]),
    ("nokia", 1.0, "nokia", ["nokia open source licen[sc]e"]),
    ("oclc-2", 1.0, "oclc", ["oclc research public licen[sc]e( 2 0)?"]),
    ("polyform-nc-1", 1.0, "polyform", ["polyform noncommercial( licen[sc]e)?( 1 0 0)?"]),
    ("polyform-sb-1", 1.0, "polyform", ["polyform small business( licen[sc]e)?( 1 0 0)?"]),
    ("parity-7", 1.0, "parity public", ["parity public licen[sc]e( 7 0 0)?"]),
    ("prosperity-3", 1.0, "prosperity public", ["prosperity public licen[sc]e( 3 0 0)?"]),
    ("hippocratic", 1.0, "hippocratic", ["hippocratic licen[sc]e( [123] [01])?"]),
    ("json", 1.0, "good not evil", ["the software shall be used for good not evil"]),
    ("json", 1.0, "json", ["json licen[sc]e"]),
    ("commons-clause", 1.0, "commons clause", ["commons clause licen[sc]e condition( v1 0)?"]),
    ("llama", 1.0, "llama", ["llama [234]( [0123])? community licen[sc]e( agreement)?"]),
    ("openrail", 1.0, "openrail", ["(creativeml |bigscience )?openrail( m)?( licen[sc]e)?"]),
    ("ofl-1.1", 1.0, "ofl 1 1", ["(sil )?ofl 1 1"]),
    ("ubuntu-font", 1.0, "ubuntu font", ["ubuntu font licen[sc]e( 1 0)?"]),
    ("free-art", 1.0, "free art", ["free art licen[sc]e( 1 3)?"]),
    ("opl-1", 1.0, "open publication", ["open publication licen[sc]e( v(ersion )?1 0)?"]),
    ("dsl", 1.0, "design science", ["design science licen[sc]e"]),
    ("etalab-2", 1.0, "licence ouverte", ["licence ouverte( open licence)?( 2 0)?"]),
    ("dl-de", 1.0, "datenlizenz", ["datenlizenz deutschland( namensnennung| zero)?( version)?( 2 0)?"]),
    ("nlod", 1.0, "norwegian licen", ["norwegian licence for open government data( 2 0)?"]),
    ("adobe", 1.0, "adobe", ["adobe (postscript afm|glyph list) licen[sc]e"]),
    ("vsl-1", 1.0, "vovida", ["vovida software licen[sc]e( v(ersion )?1 0)?"]),
    ("xnet", 1.0, "x net", ["x net licen[sc]e"]),
    ("apl-1", 1.0, "adaptive public", ["adaptive public licen[sc]e( 1 0)?"]),
    ("cpol", 1.0, "code project", ["code project open licen[sc]e( 1 02)?"]),
    ("erlpl-1.1", 1.0, "erlang public", ["erlang public licen[sc]e( v(ersion )?1 1)?"]),
    ("cc0-1", 1.0, "cc0", ["cc0( 1 0)?( universal)?( public domain dedication)?", "creative commons( zero)? cc0"]),
    ("cc0-1", 1.0, "publicdomain zero", ["creativecommons org publicdomain zero 1 0"]),
    ("cc-by-nc-nd", 1.0, "cc by nc nd", ["(creative commons )?cc by nc nd( [1234] [05])?"]),
    ("cc-by-nc-sa", 1.0, "cc by nc sa", ["(creative commons )?cc by nc sa( [1234] [05])?"]),
    ("cc-by-nc", 1.0, "cc by nc", ["(licensed under )?(creative commons )?cc by nc( [1234] [05])?"]),
    ("cc-by-nd", 1.0, "cc by nd", ["(creative commons )?cc by nd( [1234] [05])?"]),
    ("cc-by-sa", 1.0, "cc by sa", ["(licensed under )?(creative commons )?cc by sa( [1234] [05])?"]),
    ("cc-by", 1.0, "cc by", ["(licensed under )?(creative commons )?cc by( [1234] [05])?"]),
    ("cc-by-nc-nd", 1.0, "attribution noncommercial", ["creative commons attribution noncommercial no ?deriv(ative)?s?( works)?( [1234] [05])?( international| unported)?( licen[sc]e)?"]),
    ("cc-by-nc-nd", 1.0, "attribution non commercial", ["creative commons attribution non commercial no ?deriv(ative)?s?( works)?( [1234] [05])?( international| unported)?( licen[sc]e)?"]),
    ("cc-by-nc-sa", 1.0, "attribution noncommercial", ["creative commons attribution noncommercial share ?alike( [1234] [05])?( international| unported)?( licen[sc]e)?"]),
    ("cc-by-nc", 1.0, "attribution noncommercial", ["creative commons attribution noncommercial( [1234] [05])?( international| unported)?( licen[sc]e)?"]),
    ("cc-by-nc-sa", 1.0, "attribution non commercial", ["creative commons attribution non commercial share ?alike( [1234] [05])?( international| unported)?( licen[sc]e)?"]),
    ("cc-by-nc", 1.0, "attribution non commercial", ["creative commons attribution non commercial( [1234] [05])?( international| unported)?( licen[sc]e)?"]),
    ("cc-by-sa", 1.0, "attribution share", ["creative commons attribution share ?alike( [1234] [05])?( international| unported)?( licen[sc]e)?"]),
    ("cc-by-nd", 1.0, "attribution no", ["creative commons attribution no ?deriv(ative)?s?( works)?( [1234] [05])?( international| unported)?( licen[sc]e)?"]),
    ("cc-by", 1.0, "creative commons attribution", ["creative commons attribution( [1234] [05])?( international| unported)?( licen[sc]e)?"]),
    ("cc-by-nc-nd", 1.0, "creativecommons org", ["creativecommons org licenses by nc nd( [1234] [05])?"]),
    ("cc-by-nc-sa", 1.0, "creativecommons org", ["creativecommons org licenses by nc sa( [1234] [05])?"]),
    ("cc-by-nc", 1.0, "creativecommons org", ["creativecommons org licenses by nc( [1234] [05])?"]),
    ("cc-by-sa", 1.0, "creativecommons org", ["creativecommons org licenses by sa( [1234] [05])?"]),
    ("cc-by-nd", 1.0, "creativecommons org", ["creativecommons org licenses by nd( [1234] [05])?"]),
    ("cc-by", 1.0, "creativecommons org", ["creativecommons org licenses by( [1234] [05])?"]),
    ("creative-commons", 0.5, "creative commons", ["(under a )?creative commons( licen[sc]e)?"]),
    ("all-rights-reserved", 1.0, "rights reserved", ["copyright( c)?( [12]\\d{3})? .{0,80}?all rights reserved", "all rights reserved", "some rights reserved"]),
    ("public-domain", 1.0, "public domain", ["(released|placed|dedicated|put) (in|into|to) the public domain", "this work is in the public domain"]),
    ("public-domain", 0.5, "public domain", ["public domain"]),
    ("proprietary", 1.0, "proprietary", ["proprietary and confidential", "proprietary licen[sc]e", "confidential and proprietary"]),
    ("proprietary", 0.8, "prior written", ["may not be (reproduced|copied|distributed)( .{0,60}?)? without (the )?prior written (permission|consent)"]),
    ("copyleft", 0.5, "copyleft", ["copyleft( all wrongs reserved)?"]),
    ("copyright-notice", 0.5, "copyright", ["copyright( c)?( [12]\\d{3})( [12]\\d{3})?"]),
]


def _gate_words() -> list[str]:
    """Every match of any rule holds one of these, so texts without any are not searched further."""
    words = set()
    for _, _, keyword, patterns in RULES:
        for pattern in patterns:
            while pattern != (pattern := re.sub(r"\([^()]*\)\??", "", pattern)):
                pass
            words.add("licen" if "licen" in pattern else keyword)
    return sorted(word for word in words if not any(other != word and other in word for other in words))


def spoken_words(text: F.Column) -> F.Column:
    """The text's lower-case words with one space before, between and after them; a space if there are none.

    Words hold ASCII letters and digits and everything beyond ASCII; only A-Z change case.
    """
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    lowered = F.translate(F.coalesce(text, F.lit("")), upper, lower)
    inner = F.regexp_replace(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")
    return F.regexp_replace(F.concat(F.lit(" "), inner, F.lit(" ")), "^ +| +$", " ")


def _spaces(text: F.Column) -> F.Column:
    return (F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit("")))).cast("bigint")


def _phrase_places(words: F.Column, phrase: str) -> F.Column:
    """Number of places of a phrase, its first and its last start; nulls when it does not occur."""
    parts = F.split(words, f"(?<= ){phrase}(?= )", -1)
    length = phrase.count(" ") + 1
    after = F.element_at(parts, -1)
    found = F.struct(
        (F.size(parts) - 1).cast("bigint").alias("places"),
        (_spaces(parts[0]) - 1).alias("first"),
        (_spaces(words) - 1 - (_spaces(after) - 1) - length).alias("last"),
    )
    return F.when(words.contains(f" {phrase} "), found)


def _rule_table() -> F.Column:
    """The rules as a constant array, one entry per regular expression, in order."""
    entries = []
    for label, strength, keyword, patterns in RULES:
        for pattern in patterns:
            fields = {"label": label, "strength": strength, "keyword": keyword, "pattern": f"(?<= )(?:{pattern})(?= )"}
            entries.append(F.struct(F.lit(len(entries)).alias("place"), *[F.lit(v).alias(k) for k, v in fields.items()]))
    return F.array(*entries)


def _once(value: F.Column, use: Callable[[F.Column], F.Column]) -> F.Column:
    """``use(value)``, with the value computed once, however often lambdas inside refer to it."""
    return F.transform(F.array(value), use)[0]


def _running_totals(numbers: F.Column) -> F.Column:
    """Sums of an array's numbers up to and including each, by adding what stands 1, 2, 4, ... places before."""
    widths = F.transform(F.sequence(F.lit(0), F.length(F.bin(F.size(numbers)))), lambda k: F.pow(F.lit(2), k).cast("int"))
    return F.aggregate(
        widths, numbers, lambda sums, width: F.transform(sums, lambda total, i: total + F.coalesce(F.get(sums, i - width), F.lit(0)))
    )


def _matches(words: F.Column, rule: F.Column) -> F.Column:
    """All matches of one rule as an array of (place, label, strength, start, end), in characters."""
    # The text between the matches has one part more, the last.
    sizes = F.zip_with(
        F.regexp_extract_all(words, rule["pattern"], F.lit(0)),
        F.split(words, rule["pattern"], -1),
        lambda match, before: F.struct(F.length(match).alias("match"), F.coalesce(F.length(before) + F.length(match), F.lit(0)).alias("step")),
    )
    spans = _once(sizes, lambda found: F.zip_with(
        found,
        _once(F.transform(found, lambda size: size["step"]), _running_totals),
        lambda size, end: F.when(
            size["match"].isNotNull(),
            F.struct(
                rule["place"].alias("place"),
                rule["label"].alias("label"),
                rule["strength"].alias("strength"),
                (end - size["match"]).alias("start"),
                end.alias("end"),
            ),
        ),
    ))
    return F.array_compact(spans)


def _not_covered(matches: F.Column) -> F.Column:
    """Matches that lie in no match of an earlier rule.

    In order of their starts, longer ones first, a match is covered only by
    ones before it, and by none that starts further back than the longest match
    reaches. Where those begin is found by bisection.
    """
    ordered = F.sort_array(F.transform(matches, lambda m: F.struct(m["start"].alias("start"), (-m["end"]).alias("minus_end"), m["place"].alias("place"), m.alias("match"))))

    def first_from(rows: F.Column, steps: F.Column, start: F.Column) -> F.Column:
        return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(rows, at + step - 1)["start"] < start, at + step).otherwise(at))

    def keep(rows: F.Column, reach: F.Column, steps: F.Column) -> F.Column:
        def covered(row: F.Column, i: F.Column) -> F.Column:
            near = _once(first_from(rows, steps, row["start"] - reach), lambda first: F.slice(rows, first + 1, i - first))
            return F.exists(near, lambda other: (other["place"] < row["place"]) & (other["minus_end"] <= row["minus_end"]))

        return F.sort_array(F.transform(F.filter(rows, lambda row, i: ~covered(row, i)), lambda row: row["match"]))

    reach = lambda rows: F.array_max(F.transform(rows, lambda row: -row["minus_end"] - row["start"]))
    steps = lambda rows: F.transform(F.sequence(F.length(F.bin(F.size(rows))), F.lit(0), F.lit(-1)), lambda k: F.pow(F.lit(2), k).cast("int"))
    return _once(ordered, lambda rows: _once(reach(rows), lambda far: _once(steps(rows), lambda halves: keep(rows, far, halves))))


def scan(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the column ``licence`` to each row.

    It is a struct of n_words, n_base, first_word, last_word, base_labels,
    labels, score and matches. The base is the fixed phrases: how often they
    occur, the first and last word index at which one starts (null without
    any), and their labels. ``labels`` joins these with the labels of the
    rules' matches that are not suppressed; both are distinct and sorted.
    ``score`` is the strength of the best match, 0 without one. A null or empty
    text has no words and no labels.
    """
    words = F.col("__words")
    phrases = [F.col(f"__phrase{i}") for i in range(len(PHRASES))]
    gate = F.lit(False)
    for gate_word in _gate_words():
        gate = gate | words.contains(gate_word)
    live = F.filter(_rule_table(), lambda rule: F.contains(words, rule["keyword"]) & F.rlike(words, rule["pattern"]))
    matches = F.when(gate, F.flatten(F.transform(live, lambda rule: _matches(words, rule))))
    marked = (
        docs.withColumn("__words", spoken_words(F.col(text)))
        .withColumns({f"__phrase{i}": _phrase_places(words, phrase) for i, phrase in enumerate(PHRASES)})
        .withColumn("__matches", matches)
        .withColumn("__matches", _not_covered(F.col("__matches")))
    )
    none = F.array().cast("array<string>")
    base = F.array_compact(F.array(*[F.when(p.isNotNull(), F.lit(label)) for p, label in zip(phrases, PHRASES.values())]))
    rules = F.coalesce(F.transform("__matches", lambda match: match["label"]), none)
    places = [F.coalesce(p["places"], F.lit(0)) for p in phrases]
    best = F.array_max(F.transform("__matches", lambda match: match["strength"]))
    result = F.struct(
        F.greatest(_spaces(words) - 1, F.lit(0)).alias("n_words"),
        sum(places[1:], places[0]).cast("bigint").alias("n_base"),
        F.least(*[p["first"] for p in phrases]).alias("first_word"),
        F.greatest(*[p["last"] for p in phrases]).alias("last_word"),
        F.array_sort(F.array_distinct(base)).alias("base_labels"),
        F.array_sort(F.array_distinct(F.concat(base, rules))).alias("labels"),
        F.greatest(F.coalesce(best, F.lit(0.0)), F.when(F.size(base) > 0, F.lit(0.8)).otherwise(F.lit(0.0))).alias("score"),
        F.coalesce("__matches", F.array()).alias("matches"),
    )
    kept = [F.col(f"`{c}`") for c in docs.columns if c != "licence"]
    return marked.select(*kept, result.alias("licence"))
