"""Licenses named in texts, found by ordered rules in Spark's own functions.

A rule is a regular expression with a keyword, a label and a priority.  A text
is first searched for all keywords at once, and only the rules of keywords that
it holds are tried.  Of overlapping detections, one that lies inside another of
at least its priority is dropped: "GNU Lesser General Public License" names the
LGPL and not also the GPL.

In the patterns below, a space stands for any characters between two words, a
dot for itself and `~` for an optional "version" or "v".
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEPARATOR = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
# Java is ten times slower with the negated class of separators.
LETTER = r"[0-9A-Za-z\x{80}-\x{10FFFF}]"
WORD = f"{LETTER}+"

# Phrases that always count, wherever they stand.
BASE_PHRASES = {
    "cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved",
}

TEXT, TAG, NOTICE, NAME = 4, 3, 2, 1

# Label, keyword and name of each license.
NAMES = """
0bsd | bsd | (bsd zero clause|zero clause bsd)( license)?
afl-3.0 | academic | academic free license ~3.0
afl-2.1 | academic | academic free license ~2.1
agpl-3.0 | affero | gnu affero general public license( ~3(.0)?)?
agpl-1.0 | affero | affero general public license ~1(.0)?
apache-1.0 | apache | apache (software )?license ~1.0
apache-1.1 | apache | apache (software )?license ~1.1
apache-2.0 | apache | apache (software |public )?license( ~2(.0)?)?
apsl-2.0 | apple | apple public source license( ~2.0)?
artistic-1.0 | artistic | artistic license ~1.0
artistic-2.0 | artistic | artistic license( ~2.0)?
beerware | beer | beer ware license
blueoak-1.0.0 | oak | blue oak model license( ~1.0.0)?
bsd-1-clause | bsd | (bsd 1 clause|1 clause bsd)( license)?
bsd-2-clause | bsd | (bsd 2 clause|2 clause bsd|simplified bsd)( license)?
bsd-3-clause | bsd | (bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)( license)?
bsd-4-clause | bsd | (bsd 4 clause|4 clause bsd|original bsd)( license)?
bsd | bsd | bsd (style )?license
bsl-1.0 | boost | boost software license( ~1.0)?
busl-1.1 | business | business source license( ~1.1)?
cc0-1.0 | cc0 | cc0( 1.0)?( universal)?
cc0-1.0 | creative | creative commons zero( ~1.0)?( universal)?
cc-by-1.0 | cc | cc by ~1.0
cc-by-2.0 | cc | cc by ~2.0
cc-by-2.5 | cc | cc by ~2.5
cc-by-3.0 | cc | cc by ~3.0
cc-by-4.0 | cc | cc by ~4.0
cc-by-sa-2.0 | cc | cc by sa ~2.0
cc-by-sa-2.5 | cc | cc by sa ~2.5
cc-by-sa-3.0 | cc | cc by sa ~3.0
cc-by-sa-4.0 | cc | cc by sa( ~4.0)?
cc-by-nd-3.0 | cc | cc by nd ~3.0
cc-by-nd-4.0 | cc | cc by nd( ~4.0)?
cc-by-nc-3.0 | cc | cc by nc ~3.0
cc-by-nc-4.0 | cc | cc by nc( ~4.0)?
cc-by-nc-sa-3.0 | cc | cc by nc sa ~3.0
cc-by-nc-sa-4.0 | cc | cc by nc sa( ~4.0)?
cc-by-nc-nd-3.0 | cc | cc by nc nd ~3.0
cc-by-nc-nd-4.0 | cc | cc by nc nd( ~4.0)?
cc-by-4.0 | creative | creative commons attribution( ~4.0)?( international)?( license)?
cc-by-3.0 | creative | creative commons attribution ~3.0( unported)?( license)?
cc-by-sa-4.0 | creative | creative commons attribution share ?alike( ~4.0)?( international)?( license)?
cc-by-sa-3.0 | creative | creative commons attribution share ?alike ~3.0( unported)?( license)?
cc-by-nd-4.0 | creative | creative commons attribution no ?deriv(ative)?s( ~4.0)?( international)?( license)?
cc-by-nc-4.0 | creative | creative commons attribution non ?commercial( ~4.0)?( international)?( license)?
cc-by-nc-sa-4.0 | creative | creative commons attribution non ?commercial share ?alike( ~4.0)?( license)?
cc-by-nc-nd-4.0 | creative | creative commons attribution non ?commercial no ?deriv(ative)?s( ~4.0)?( license)?
cddl-1.0 | cddl | cddl( ~1.0)?
cddl-1.0 | common | common development and distribution license( ~1.0)?
cddl-1.1 | common | common development and distribution license ~1.1
cecill-2.1 | cecill | cecill( free software)?( license)?( ~2.1)?
cecill-b | cecill | cecill b( license)?
cecill-c | cecill | cecill c( license)?
cpal-1.0 | common | common public attribution license( ~1.0)?
cpl-1.0 | common | common public license( ~1.0)?
ecl-2.0 | educational | educational community license( ~2.0)?
efl-2.0 | eiffel | eiffel forum license( ~2.0)?
elastic-2.0 | elastic | elastic license( ~2.0)?
epl-1.0 | eclipse | eclipse public license ~1.0
epl-2.0 | eclipse | eclipse public license( ~2.0)?
eupl-1.1 | european | european union public licen[cs]e ~1.1
eupl-1.2 | european | european union public licen[cs]e( ~1.2)?
eupl-1.2 | eupl | eupl( ~1.2)?
gfdl-1.2 | gnu | gnu free documentation license ~1.2
gfdl-1.3 | gnu | gnu free documentation license( ~1.3)?
gpl-1.0 | gnu | gnu general public license ~1(.0)?
gpl-2.0 | gnu | gnu general public license ~2(.0)?
gpl-3.0 | gnu | gnu general public license ~3(.0)?
gpl | gnu | gnu general public license
gpl-2.0 | gpl | (gnu )?gpl ?~2(.0)?
gpl-3.0 | gpl | (gnu )?gpl ?~3(.0)?
hpnd | historical | historical permission notice and disclaimer
ijg | independent | independent jpeg group license
ipl-1.0 | ibm | ibm public license( ~1.0)?
isc | isc | isc license
lgpl-2.0 | gnu | gnu library general public license( ~2(.0)?)?
lgpl-2.1 | gnu | gnu lesser general public license ~2.1
lgpl-3.0 | gnu | gnu lesser general public license( ~3(.0)?)?
lgpl-2.1 | lgpl | (gnu )?lgpl ?~2.1
lgpl-3.0 | lgpl | (gnu )?lgpl ?~3(.0)?
libpng-2.0 | libpng | libpng license( ~2(.0)?)?
lppl-1.3c | latex | latex project public license( ~1.3c?)?
lpl-1.02 | lucent | lucent public license( ~1.02)?
mit | license | (mit|expat)( x11)? license
mit-0 | license | mit no attribution license
mpl-1.0 | mozilla | mozilla public license ~1.0
mpl-1.1 | mozilla | mozilla public license ~1.1
mpl-2.0 | mozilla | mozilla public license( ~2.0)?
ms-pl | microsoft | microsoft public license
ms-rl | microsoft | microsoft reciprocal license
mulanpsl-2.0 | mulan | mulan (permissive software|psl)( license)?( ~2(.0)?)?
ncsa | ncsa | (university of illinois )?ncsa open source license
odbl-1.0 | database | (odc )?open database license( ~1.0)?
odc-by-1.0 | commons | open data commons attribution license( ~1.0)?
ofl-1.1 | sil | sil open font license( ~1.1)?
openssl | openssl | openssl license
osl-3.0 | open | open software license( ~3.0)?
pddl-1.0 | dedication | public domain dedication and license( ~1.0)?
php-3.01 | php | php license( ~3.01)?
postgresql | postgresql | postgresql license
psf-2.0 | python | python software foundation license( ~2(.0)?)?
python-2.0 | python | python license( ~2(.0)?)?
ruby | ruby | ruby license
sleepycat | sleepycat | sleepycat license
sspl-1.0 | server | server side public license( ~1(.0)?)?
unicode-3.0 | unicode | unicode license( ~3(.0)?)?
unlicense | unlicense | (the )?unlicense
upl-1.0 | universal | universal permissive license( ~1.0)?
vim | vim | vim license
w3c | w3c | w3c software( notice and)? license
wtfpl | wtfpl | wtfpl( ~2(.0)?)?
x11 | x11 | x11 license
zlib | zlib | zlib( libpng)? license
zpl-2.1 | zope | zope public license( ~2.1)?
"""

# Label, keyword and a passage that only the license text or its usual notice holds.
PASSAGES = """
mit | hereby | permission is hereby granted free of charge to any person obtaining a copy
isc | permission | permission to use copy modify and(/or)? distribute this software for any purpose with or without fee
bsd | redistribution | redistribution and use in source and binary forms with or without modification
bsd-3-clause | endorse | may be used to endorse or promote products derived from this software
bsd-4-clause | advertising | all advertising materials mentioning features or use of this software
apache-2.0 | compliance | you may not use this file except in compliance with the license
gpl | redistribute | you can redistribute it and(/or)? modify it under the terms of the gnu general public license
lgpl | redistribute | you can redistribute it and(/or)? modify it under the terms of the gnu lesser general public license
agpl-3.0 | redistribute | you can redistribute it and(/or)? modify it under the terms of the gnu affero general public license
gpl | copyleft | is a free copyleft license for software and other kinds of works
gfdl | invariant | with no invariant sections no front cover texts and no back cover texts
mpl-2.0 | mozilla | this source code form is subject to the terms of the mozilla public license
mpl-1.1 | mozilla | the contents of this file are subject to the mozilla public license
epl | accompanying | the accompanying materials are made available under the terms of the eclipse public license
cddl-1.0 | common | subject to the terms of the common development and distribution license
zlib | misrepresented | the origin of this software must not be misrepresented
bsl-1.0 | organization | to any person or organization obtaining a copy of the software and accompanying documentation covered by this license
unlicense | unencumbered | this is free and unencumbered software released into the public domain
cc0-1.0 | waived | has waived all copyright and related or neighboring rights
ofl-1.1 | font | this font software is licensed under the sil open font license
beerware | beer | you can buy me a beer in return
artistic-2.0 | artistic | the package may be distributed under the artistic license
public-domain | domain | (released|placed|dedicated) (in|into|to) the public domain
public-domain | domain | this work is in the public domain
proprietary | proprietary | (proprietary and confidential|confidential and proprietary)
proprietary | reproduced | may not be (copied|reproduced) (or distributed )?without (the )?(prior |express )?(written )?permission
proprietary | unauthorized | unauthorized (copying|use|distribution|reproduction) (of this (file|work|software) )?is (strictly )?prohibited
non-commercial | commercial | for (personal and )?non ?commercial use only
no-derivatives | derivative | no derivative works (are )?(allowed|permitted)
share-alike | contributions | distribute your contributions under the same license as the original
copyright | copyright | copyright (c )?(19|20)[0-9][0-9]
"""

# Label, keyword and the address where the license stands.
ADDRESSES = """
apache-2.0 | apache | apache.org/licenses/license-2.0
agpl-3.0 | gnu | gnu.org/licenses/agpl
lgpl | gnu | gnu.org/(licenses|copyleft)/lgpl
gpl | gnu | gnu.org/(licenses|copyleft)/gpl
gfdl | gnu | gnu.org/(licenses|copyleft)/fdl
mpl-2.0 | mozilla | mozilla.org/(en-us/)?mpl/2.0
mpl-1.1 | mozilla | mozilla.org/mpl/mpl-1.1
cc0-1.0 | creativecommons | creativecommons.org/publicdomain/zero/1.0
public-domain | creativecommons | creativecommons.org/publicdomain/mark/1.0
cc-by | creativecommons | creativecommons.org/licenses/by/[1-4].[05]
cc-by-sa | creativecommons | creativecommons.org/licenses/by-sa/[1-4].[05]
cc-by-nd | creativecommons | creativecommons.org/licenses/by-nd/[1-4].[05]
cc-by-nc | creativecommons | creativecommons.org/licenses/by-nc/[1-4].[05]
cc-by-nc-sa | creativecommons | creativecommons.org/licenses/by-nc-sa/[1-4].[05]
cc-by-nc-nd | creativecommons | creativecommons.org/licenses/by-nc-nd/[1-4].[05]
mit | opensource | opensource.org/licenses?/mit
bsd-3-clause | opensource | opensource.org/licenses?/bsd-3-clause
bsd-2-clause | opensource | opensource.org/licenses?/bsd-2-clause
isc | opensource | opensource.org/licenses?/isc
bsl-1.0 | boost | boost.org/license_1_0
epl | eclipse | eclipse.org/legal/epl
ofl-1.1 | sil | scripts.sil.org/ofl
unlicense | unlicense | unlicense.org
odbl-1.0 | opendatacommons | opendatacommons.org/licenses/odbl
"""


@dataclass(frozen=True)
class Rule:
    label: str
    keyword: str
    pattern: str
    priority: int


def whole_words(pattern: str) -> str:
    return f"(?i)(?<!{LETTER})(?:{pattern})(?!{LETTER})"


def expression(text: str) -> str:
    """The regular expression of a pattern in the notation above."""
    text = text.replace(".", r"\.").replace("~", "(version |v)?")
    # "share ?alike" may be one word.
    text = text.replace(" ?", f"{SEPARATOR}?").replace(" ", f"{SEPARATOR}+")
    return whole_words(text.replace("license", "licen[cs]e"))


def entries(table: str) -> list[list[str]]:
    return [[part.strip() for part in line.split(" | ")] for line in table.strip().splitlines()]


def all_rules() -> list[Rule]:
    """Every rule in order: of equal detections, the first one stands."""
    rules = [Rule(label, word, expression(text), TEXT) for label, word, text in entries(PASSAGES)]
    rules += [Rule(label, word, expression(text), NOTICE) for label, word, text in entries(ADDRESSES)]
    for label in dict.fromkeys(label for label, _, _ in entries(NAMES)):
        tag = "spdx license identifier " + label + "( only| or later)?"
        rules.append(Rule(label, "spdx", expression(tag.replace("-", " ")), TAG))
    for label, word, name in entries(NAMES):
        notice = f"(licensed|released|distributed|available|published|covered) (under|by) (the )?(terms of )?(the )?({name})"
        rules += [Rule(label, word, expression(notice), NOTICE), Rule(label, word, expression(name), NAME)]
    return rules


def held_keywords(text: str, rules: list[Rule]) -> Column:
    """The different keywords in a text, in lower case."""
    # Longer words come first, and those with the same first letter are tried together.
    by_letter: dict[str, list[str]] = {}
    for word in sorted({rule.keyword for rule in rules}, reverse=True):
        by_letter.setdefault(word[0], []).append(word[1:].replace("icense", "icen[cs]e"))
    words = "|".join(f"{letter}(?:{'|'.join(rest)})" for letter, rest in by_letter.items())
    # A version may follow at once, as in GPLv2.
    pattern = f"(?i)(?<!{LETTER})(?:{words})(?:(?!{LETTER})|(?=v?[0-9]))"
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.array_distinct(F.transform(found, lambda w: F.replace(F.lower(w), F.lit("licence"), F.lit("license"))))


def detections(text: str, rules: list[Rule]) -> Column:
    """For each rule that applies, the lengths of its matches and of the text before each."""
    by_keyword: dict[str, list[dict]] = {}
    for number, rule in enumerate(rules):
        by_keyword.setdefault(rule.keyword, []).append({"number": number, **asdict(rule)})
    lookup = F.from_json(
        F.lit(json.dumps(by_keyword)),
        "map<string, array<struct<number: int, label: string, pattern: string, priority: int>>>",
    )

    def matches(rule: Column) -> Column:
        sizes = F.transform(F.regexp_extract_all(text, rule["pattern"], F.lit(0)), F.length)
        before = F.transform(F.split(text, rule["pattern"], -1), F.length)
        return F.struct(
            rule["number"].alias("number"), rule["label"].alias("label"),
            rule["priority"].alias("priority"),
            F.arrays_zip(
                # The text after the last match is left out.
                F.slice(before, 1, F.size(sizes)).alias("before"), sizes.alias("size"),
            ).alias("places"),
        )

    tried = F.flatten(F.transform(
        held_keywords(text, rules),
        lambda word: F.transform(F.element_at(lookup, word), matches),
    ))
    return F.filter(tried, lambda rule: F.size(rule["places"]) > 0)


def base_columns(text: str) -> dict[str, Column]:
    """Where the base phrases stand, counted in words."""
    phrases = "|".join(f"{SEPARATOR}+".join(phrase.split()) for phrase in BASE_PHRASES)
    pattern = F.lit(whole_words(phrases))
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    some, around = F.size(found) > 0, F.split(text, pattern, -1)

    def words(part: Column) -> Column:
        return F.regexp_count(part, F.lit(WORD)).cast("long")

    label = F.create_map(*(F.lit(x) for pair in BASE_PHRASES.items() for x in pair))
    labels = F.transform(found, lambda phrase: F.element_at(
        label, F.regexp_replace(F.lower(phrase), f"{SEPARATOR}+", " ")
    ))
    return {
        "n_words": words(F.col(text)),
        "n_base": F.size(found).cast("long"),
        "first_word": F.when(some, words(around[0])),
        "after_last": F.when(some, words(F.concat(F.element_at(found, -1), F.element_at(around, -1)))),
        "labels": F.array_sort(F.array_distinct(labels)),
    }


OUTPUTS = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]


def scan_licenses(df: DataFrame, text: str = "text") -> DataFrame:
    """Return all columns but the text, with the licenses found in it.

    `n_words` counts the words, `n_base` the places of a base phrase, and
    `first_word` and `last_word` are the numbers of the words where the first
    and the last of these start.  `base_labels` and `labels` are sorted and
    joined by commas, without the rules' labels and with them.  `score` is the
    highest priority that stands as a share of the highest there is; a base
    phrase counts as a notice.

    A null or empty text has no words and no labels.  Repeated rows are each
    scanned.  Output columns replace input columns of the same names.
    """
    rules = all_rules()
    kept = F.struct(F.lit(0).alias("kept"), *(c for c in df.columns if c not in (text, *OUTPUTS)))
    whole = df.select(kept.alias("row"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    base = F.struct(*(column.alias(name) for name, column in base_columns("text").items()))
    scanned = whole.select(
        "row", base.alias("base"), F.monotonically_increasing_id().alias("number"),
        detections("text", rules).alias("rules"),
    ).select("row", "base", "number", F.explode_outer("rules").alias("rule")).select(
        "row", "base", "number", "rule.label", "rule.priority", F.col("rule.number").alias("order"),
        F.posexplode_outer("rule.places").alias("place", "match"),
    )

    # A match starts after all text and all matches before it.
    in_rule = Window.partitionBy("number", "order").orderBy("place")
    end = F.sum(F.col("match.before") + F.col("match.size")).over(in_rule)
    # What starts earlier, or is longer, or comes first among equals, may hold a match.
    earlier = Window.partitionBy("number").orderBy(
        "start", F.desc("end"), F.desc("priority"), "order"
    ).rowsBetween(Window.unboundedPreceding, -1)
    reach = F.array(*(
        F.max(F.when(F.col("priority") >= least, F.col("end"))).over(earlier)
        for least in range(NAME, TEXT + 1)
    ))
    # All rows of a text stay in one task from here on; they hold numbers, not the text.
    standing = (
        scanned.repartition("number").withColumn("end", end)
        .withColumn("start", F.col("end") - F.col("match.size"))
        .withColumn("reach", F.element_at(reach, F.coalesce("priority", F.lit(NAME))))
        .withColumn("stands", F.col("end") > F.coalesce("reach", F.lit(0)))
    )
    found = standing.groupBy("number").agg(
        F.first("row").alias("row"), F.first("base").alias("base"),
        F.collect_set(F.when(F.col("stands"), F.col("label"))).alias("labels"),
        F.max(F.when(F.col("stands"), F.col("priority"))).alias("priority"),
    )
    base_priority = F.when(F.col("base.n_base") > 0, NOTICE).otherwise(0)
    score = F.greatest(F.coalesce("priority", F.lit(0)), base_priority) / TEXT
    return found.select(
        "row.*", "base.n_words", "base.n_base", "base.first_word",
        (F.col("base.n_words") - F.col("base.after_last")).alias("last_word"),
        F.array_join("base.labels", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base.labels", "labels")), ",").alias("labels"),
        score.alias("score"),
    ).drop("kept")
