"""Detection rules for software, content, data and model licenses, in priority order.

Each line has a label, a keyword and a pattern. The pattern is a regular expression over lowercase
words separated by single spaces, so "GPL-2.0" is normalized to "gpl 2 0". Patterns match whole
words only, and every match must contain the keyword as a word.
"""

from typing import NamedTuple


class Rule(NamedTuple):
    """A license detection rule. Base rule matches are reported even when suppressed."""

    label: str
    keyword: str
    pattern: str
    confidence: float
    is_base: bool = False


# Shared regex fragments, such as the version prefix and the "or later" clause.
_PATTERN_FRAGMENTS = {
    "{v}": " (?:version |ver |v ?)?",
    "{later}": "(?: of the license)? or(?: at your option)?(?: any)? (?:later|newer)(?: version)?",
    "{spdx}": "spdx license identifier",
    "{by}": "creative commons attribution",
}

# Machine-readable SPDX tags.
_SPDX_TAG_RULES = """
agpl-3.0          spdx  {spdx} agpl 3 0(?: only| or later)?
lgpl-3.0          spdx  {spdx} lgpl 3 0(?: only| or later)?
lgpl-2.1          spdx  {spdx} lgpl 2 1(?: only| or later)?
lgpl-2.0          spdx  {spdx} lgpl 2 0(?: only| or later)?
gpl-3.0-or-later  spdx  {spdx} gpl 3 0 or later
gpl-2.0-or-later  spdx  {spdx} gpl 2 0 or later
gpl-3.0           spdx  {spdx} gpl 3 0(?: only)?
gpl-2.0           spdx  {spdx} gpl 2 0(?: only)?
apache-2.0        spdx  {spdx} apache 2 0
mit-0             spdx  {spdx} mit 0
mit               spdx  {spdx} mit
bsd-2-clause      spdx  {spdx} bsd 2 clause
bsd-3-clause      spdx  {spdx} bsd 3 clause
0bsd              spdx  {spdx} 0bsd
isc               spdx  {spdx} isc
mpl-2.0           spdx  {spdx} mpl 2 0
epl-2.0           spdx  {spdx} epl 2 0
bsl-1.0           spdx  {spdx} bsl 1 0
zlib              spdx  {spdx} zlib
unlicense         spdx  {spdx} unlicense
cc0               spdx  {spdx} cc0 1 0
"""

# Phrases from license texts and standard notices.
_LICENSE_TEXT_RULES = """
mit            hereby           permission is hereby granted free of charge to any person obtaining
mit            substantial      be included in all copies or substantial portions of the software
bsl-1.0        hereby           hereby granted free of charge to any person or organization
ofl-1.1        font             any person obtaining a copy of the font software
ncsa           restriction      to deal with the software without restriction
isc            hereby           this software for any purpose with or without fee is hereby
postgresql     hereby           without fee and without a written agreement is hereby granted
hpnd           hereby           its documentation for any purpose and without fee is hereby granted
bsd-4-clause   advertising      all advertising materials mentioning features or use of
bsd-3-clause   endorse          may (?:not )?be used to endorse or promote products derived from
bsd            redistribution   redistribution and use in source and binary forms
bsd            redistributions  redistributions of source code must retain the above copyright
zlib           misrepresented   the origin of this software must not be misrepresented
apache-2.0     compliance       you may not use this file except in compliance with the license
apache-2.0     apache           licensed to the apache software foundation(?: asf)? under one
apache-2.0     reproduction     terms and conditions for use reproduction and distribution
mpl-2.0        mozilla          this source code form is subject to the terms of the mozilla public
mpl-1.1        mozilla          the contents of this file are subject to the mozilla public license
epl            eclipse          materials are made available under the terms of the eclipse public
gfdl           invariant        with no invariant sections no front cover texts
fsfap          royalty          permitted in any medium without royalty provided the copyright
unlicense      unencumbered     free and unencumbered software released into the public domain
cc0            waived           has waived all copyright and related or neighbou?ring rights
beerware       beer             you can buy me a beer in return
json           evil             the software shall be used for good not evil
openssl        openssl          includes software developed by the openssl project
sqlite         disclaims        the author disclaims copyright to this source code
public-domain  gutenberg        almost no restrictions whatsoever(?: [a-z]+){0,16} project gutenberg
proprietary    prohibited       unauthori[sz]ed (?:copying|use)(?: [a-z]+){0,8} prohibited
proprietary    reproduced       no part of this [a-z]+ may be reproduced
proprietary    rewritten        may not be published broadcast rewritten or redistributed
no-ai-training train            may not be used to train (?:any )?(?:ai|artificial|machine learning)
no-ai-training mining           (?:including those for|reserves the right of) text and data mining
"""

# License URLs.
_URL_RULES = """
cc-by-nc-nd    creativecommons  creativecommons org licenses by nc nd
cc-by-nc-sa    creativecommons  creativecommons org licenses by nc sa
cc-by-nc       creativecommons  creativecommons org licenses by nc
cc-by-nd       creativecommons  creativecommons org licenses by nd
cc-by-sa       creativecommons  creativecommons org licenses by sa
cc-by          creativecommons  creativecommons org licenses by
cc0            creativecommons  creativecommons org publicdomain zero
public-domain  creativecommons  creativecommons org publicdomain mark
apache-2.0     apache           apache org licenses license 2 0
agpl           gnu              gnu org licenses agpl
lgpl           gnu              gnu org (?:licenses|copyleft)(?: old licenses)? (?:lgpl|lesser)
gpl            gnu              gnu org (?:licenses|copyleft)(?: old licenses)? gpl
gfdl           gnu              gnu org (?:licenses|copyleft) fdl
mit            opensource       opensource org licenses? mit
bsd-2-clause   opensource       opensource org licenses? bsd 2 clause
bsd-3-clause   opensource       opensource org licenses? bsd 3 clause
isc            opensource       opensource org licenses? isc
mpl-2.0        mozilla          mozilla org(?: en us)? mpl 2 0
epl-2.0        eclipse          eclipse org legal epl (?:2 0|v20)
epl-1.0        eclipse          eclipse org legal epl v10
bsl-1.0        boost            boost org license 1 0
odbl           opendatacommons  opendatacommons org licenses odbl
odc-by         opendatacommons  opendatacommons org licenses by
pddl           opendatacommons  opendatacommons org licenses pddl
ofl-1.1        ofl              scripts sil org ofl
unlicense      unlicense        unlicense org
"""

# License names with a version or variant.
_EXACT_NAME_RULES = """
agpl-3.0           affero     (?:gnu )?affero general public licen[cs]e(?: agpl)?{v}3(?: 0)?
agpl-3.0           agpl       agpl{v}3(?: 0)?
agpl-3.0           agplv3     agplv3
lgpl-3.0           lesser     (?:gnu )?lesser general public licen[cs]e(?: lgpl)?{v}3(?: 0)?
lgpl-2.1           lesser     (?:gnu )?lesser general public licen[cs]e(?: lgpl)?{v}2 1
lgpl-2.0           gnu        gnu library general public licen[cs]e{v}2(?: 0)?
lgpl-3.0           lgpl       lgpl{v}3(?: 0)?
lgpl-2.1           lgpl       lgpl{v}2 1
lgpl-3.0           lgplv3     lgplv3
lgpl-2.1           lgplv2     lgplv2 1
gpl-3.0-or-later   gnu        gnu general public license(?: [a-z]+){0,8}{v}3(?: 0)?{later}
gpl-2.0-or-later   gnu        gnu general public license(?: [a-z]+){0,8}{v}2(?: 0)?{later}
gpl-3.0            gnu        gnu general public licen[cs]e(?: gpl)?{v}3(?: 0)?
gpl-2.0            gnu        gnu general public licen[cs]e(?: gpl)?{v}2(?: 0)?
gpl-1.0            gnu        gnu general public licen[cs]e(?: gpl)?{v}1(?: 0)?
gpl-3.0            gnu        version 3 of the gnu general public licen[cs]e
gpl-2.0            gnu        version 2 of the gnu general public licen[cs]e
gpl-3.0-or-later   gpl        gpl{v}3(?: 0)?{later}
gpl-2.0-or-later   gpl        gpl{v}2(?: 0)?{later}
gpl-3.0            gpl        gpl{v}3(?: 0)?
gpl-2.0            gpl        gpl{v}2(?: 0)?
gpl-3.0-or-later   gplv3      gplv3{later}
gpl-2.0-or-later   gplv2      gplv2{later}
gpl-3.0            gplv3      gplv3
gpl-2.0            gplv2      gplv2
gfdl-1.3           gnu        gnu free documentation licen[cs]e{v}1 3
gfdl-1.2           gnu        gnu free documentation licen[cs]e{v}1 2
apache-2.0         apache     apache(?: software)? licen[cs]e{v}2(?: 0)?
apache-2.0         apache     apache{v}2(?: 0)? licen[cs]ed?
apache-1.1         apache     apache(?: software)? licen[cs]e{v}1 1
mpl-2.0            mozilla    mozilla public licen[cs]e{v}2(?: 0)?
mpl-1.1            mozilla    mozilla public licen[cs]e{v}1 1
mpl-2.0            mpl        mpl{v}2 0
mpl-1.1            mpl        mpl{v}1 1
epl-2.0            eclipse    eclipse public licen[cs]e{v}2(?: 0)?
epl-1.0            eclipse    eclipse public licen[cs]e{v}1(?: 0)?
epl-2.0            epl        epl{v}2 0
epl-1.0            epl        epl{v}1 0
eupl-1.2           eupl       eupl{v}1 2
eupl-1.1           eupl       eupl{v}1 1
cddl-1.1           cddl       cddl{v}1 1
cddl-1.0           cddl       cddl{v}1 0
artistic-2.0       artistic   artistic licen[cs]e{v}2(?: 0)?
artistic-1.0       artistic   artistic licen[cs]e{v}1(?: 0)?
bsd-4-clause       bsd        (?:4|four) clause bsd|bsd 4 clause|original bsd licen[cs]e
bsd-3-clause       bsd        (?:3|three) clause bsd|bsd 3 clause|(?:new|modified) bsd licen[cs]e
bsd-2-clause       bsd        (?:2|two) clause bsd|bsd 2 clause|simplified bsd licen[cs]e
bsd-2-clause       freebsd    freebsd licen[cs]e
0bsd               bsd        bsd zero clause|zero clause bsd
mit-0              mit        mit no attribution
ofl-1.1            font       (?:sil )?open font licen[cs]e{v}1 1
cecill-b           cecill     cecill b
cecill-c           cecill     cecill c
cc-by-nc-nd        cc         cc by nc nd
cc-by-nc-sa        cc         cc by nc sa
cc-by-nc           cc         cc by nc
cc-by-nd           cc         cc by nd
cc-by-sa           cc         cc by sa
cc-by-nc-nd        commons    {by} non ?commercial no ?deriv(?:s|atives|ative works)
cc-by-nc-sa        commons    {by} non ?commercial share ?alike
cc-by-nc           commons    {by} non ?commercial
cc-by-nd           commons    {by} no ?deriv(?:s|atives|ative works)
cc-by-sa           commons    {by} share ?alike
cc-by-nc-nd        namensnennung  namensnennung nicht ?kommerziell keine ?bearbeitung(?:en)?
cc-by-nc           namensnennung  namensnennung nicht ?kommerziell
cc-by-sa           namensnennung  namensnennung weitergabe unter gleichen bedingungen
cc-by-nc           commerciale    attribution pas d utilisation commerciale
cc-by-sa           partage        attribution partage dans les mêmes conditions
cc-by-nc           atribución     atribución no ?comercial
cc-by-sa           atribución     atribución compartir ?igual
"""

# Generic license names and statements that reserve or waive rights.
_GENERIC_NAME_RULES = """
agpl           affero       (?:gnu )?affero (?:general public licen[cs]e|gpl)
agpl           agpl         gnu agpl|agpl licen[cs]ed?|under (?:the )?agpl
lgpl           lesser       (?:gnu lesser|lesser gnu|lesser) (?:general public licen[cs]e|gpl)
lgpl           gnu          gnu library general public licen[cs]e
lgpl           lgpl         gnu lgpl|lgpl licen[cs]ed?|under (?:the )?lgpl
gpl            gpl          gnu gpl|gpl licen[cs]ed?|under (?:the )?gpl
gpl            gnu          gnu (?:general public licence|public licen[cs]e)
gpl            gnu          licence publique générale gnu|licencia pública general (?:de )?gnu
gfdl           gnu          gnu (?:free documentation licen[cs]e|fdl)
gfdl           gfdl         gfdl
apache         apache       apache (?:software licen[cs]e|licence|licensed|lizenz)
mit            mit          mit (?:licence|licensed|style licen[cs]e)|licen(?:se|ce|cia) mit
mit            expat        expat licen[cs]e
x11            x11          x11 licen[cs]e
bsd            bsd          bsd(?: style| like)? licen[cs]ed?
isc            isc          isc licen[cs]ed?
mpl            mozilla      mozilla public licen[cs]e
npl            netscape     netscape public licen[cs]e
epl            eclipse      eclipse public licen[cs]e
bsd-3-clause   eclipse      eclipse distribution licen[cs]e
eupl           european     european union public licen[cs]e
eupl           eupl         under the eupl
cddl           license      common development and distribution license
cpl            license      common public license
cpal           attribution  common public attribution licen[cs]e
artistic       artistic     (?:perl )?artistic license
artistic       perl         under the same terms as perl(?: 5)? itself
bsl-1.0        boost        boost software licen[cs]e
busl           license      business source license
sspl           license      server side public license
elastic        elastic      elastic licen[cs]e
commons-clause commons      commons clause
polyform       polyform     polyform (?:noncommercial|shield|perimeter|strict|small business)
zlib           zlib         zlib(?: libpng)? licen[cs]e
libpng         libpng       libpng licen[cs]e
psf            python       python software foundation licen[cs]e
php            php          php licen[cs]e
ruby           ruby         ruby(?: s)? licen[cs]e
vim            vim          vim licen[cs]e
postgresql     postgresql   postgresql licen[cs]e
openssl        openssl      openssl licen[cs]e
openldap       openldap     openldap public licen[cs]e
ncsa           ncsa         ncsa open source licen[cs]e
ms-pl          microsoft    microsoft public licen[cs]e
ms-rl          reciprocal   microsoft reciprocal licen[cs]e
apsl           apple        apple public source licen[cs]e
ipl            ibm          ibm public licen[cs]e
afl            academic     academic free licen[cs]e
osl            license      open software license
ecl            educational  educational community licen[cs]e
upl            permissive   universal permissive licen[cs]e
lppl           latex        latex project public licen[cs]e
zpl            zope         zope public licen[cs]e
sleepycat      sleepycat    sleepycat (?:public )?licen[cs]e
cecill         cecill       licence cecill|cecill licen[cs]e
mulan          mulan        mulan (?:psl|permissive software licen[cs]e)
nasa           nasa         nasa open source agreement
unicode        unicode      unicode (?:inc )?licen[cs]e
w3c            w3c          w3c (?:software|document)(?: and document| notice and)? licen[cs]e
wtfpl          wtfpl        wtfpl
unlicense      unlicense    the unlicense
beerware       beerware     beerware
ofl            font         (?:sil )?open font licen[cs]e
odbl           database     open database licen[cs]e
odbl           odbl         odbl
odc-by         commons      open data commons attribution
pddl           dedication   public domain dedication and licen[cs]e
cdla           agreement    community data licen[cs]e agreement
ogl            government   open government licen[cs]e
etalab         ouverte      licence ouverte
dl-de          datenlizenz  datenlizenz deutschland
free-art       libre        licence art libre
openrail       openrail     (?:creativeml |bigscience |bigcode )?openrail
cc0            cc0          cc0
cc0            commons      creative commons zero
cc-by          commons      {by}
public-domain  domain       (?:released|dedicated|placed) (?:in|into|to) the public domain
public-domain  domain       public domain mark|this (?:work|file|code) is in the public domain
public-domain  gemeinfrei   ist gemeinfrei
non-commercial use          for (?:personal (?:and )?)?non ?commercial use only
proprietary    proprietary  proprietary and confidential|confidential and proprietary
proprietary    agreement    end user licen[cs]e agreement
"""

# Base rules: unversioned names of the four most common license families.
_BASE_RULES = """
gpl     gnu     gnu general public license
apache  apache  apache license
cc-by   cc      cc by
mit     mit     mit license
"""

# Low-confidence hints that appear in both open and proprietary works.
_HINT_RULES = """
all-rights-reserved  reserved      all rights reserved
all-rights-reserved  vorbehalten   alle rechte vorbehalten
all-rights-reserved  réservés      tous droits réservés
all-rights-reserved  reservados    todos (?:los derechos|os direitos) reservados
all-rights-reserved  riservati     tutti i diritti (?:sono )?riservati
all-rights-reserved  voorbehouden  alle rechten voorbehouden
creative-commons     commons       creative commons (?:licen[cs]ed?|lizenz)
creative-commons     reserved      some rights reserved
"""


def _parse_rules(table: str, confidence: float, is_base: bool = False) -> list[Rule]:
    for placeholder, fragment in _PATTERN_FRAGMENTS.items():
        table = table.replace(placeholder, fragment)
    return [
        Rule(*line.split(None, 2), confidence, is_base)
        for line in table.strip().splitlines()
    ]


RULES = (
    *_parse_rules(_SPDX_TAG_RULES, 1.0),
    *_parse_rules(_LICENSE_TEXT_RULES, 0.95),
    *_parse_rules(_URL_RULES, 0.9),
    *_parse_rules(_EXACT_NAME_RULES, 0.9),
    *_parse_rules(_GENERIC_NAME_RULES, 0.7),
    *_parse_rules(_BASE_RULES, 0.7, is_base=True),
    *_parse_rules(_HINT_RULES, 0.4),
)
