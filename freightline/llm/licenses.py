"""Finding the licence of every file of a source tree.

Words of a file are compared with three kinds of templates: full licence texts, the usual file headers, and
notices of a few words. Wherever a file has words that a template can be told by (a word such as "licensed", or
the opening phrase of a full text), a window of the template's length is laid around them so that both coincide.
Line breaks and comment signs do not matter. A file named like a licence file is also compared as a whole.

Window and template become vectors of weighted words (TF-IDF over the templates; a word that no template has
counts as the rarest) and match if their cosine is at least MIN_COSINE. A full text goes before a header and a
header before a notice, since long texts name other licences too; among equals the largest cosine wins.

A file is a licence file if it is named like one, or if at least half of its words are the matching window or lines
that speak of a licence. A file without a licence of its own takes that of the licence file in the nearest directory
above it.

A null text has no licence; a null path lies in no directory. If a directory has several licence files, the
first path counts. Repeated rows each get their own, equal result, and columns of any name pass through.
"""

from __future__ import annotations

import json
import math
import re
import zlib
from collections import Counter
from importlib.resources import files as package_files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightline.llm.columns import computed_once, unused_prefix

MIN_COSINE = 0.6

#: Common notices by SPDX licence identifier.
NOTICES: list[tuple[str, str]] = [
    ("AGPL-3.0", "GNU Affero General Public License, version 3"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International Public License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International Public License"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International Public License"),
    ("CC0-1.0", "Dedicated to the public domain under the CC0 1.0 license"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-2.0", "GNU General Public License, version 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "GNU General Public License, version 3"),
    ("ISC", "Released under the ISC License"),
    ("ISC", "ISC License"),
    ("LGPL-2.1", "GNU Lesser General Public License, version 2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License, version 3"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "MIT License"),
    ("MPL-2.0", "Mozilla Public License, version 2.0"),
]

_GNU = (
    "{subject} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by "
    "the Free Software Foundation, either version {version} of the License, or (at your option) any later version. {subject} is "
    "distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
    "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details. You should have received a copy "
    "of the GNU {name} along with {subject}. If not, see <https://www.gnu.org/licenses/>."
)

#: What files of a licence usually begin with.
HEADERS: list[tuple[str, str]] = [
    ("AGPL-3.0", _GNU.format(subject="this program", name="Affero General Public License", version="3")),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the '
        "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable "
        'law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES '
        "OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and "
        "limitations under the License.",
    ),
    ("GPL-2.0", _GNU.format(subject="this program", name="General Public License", version="2")),
    ("GPL-3.0", _GNU.format(subject="this program", name="General Public License", version="3")),
    ("LGPL-2.1", _GNU.format(subject="this library", name="Lesser General Public License", version="2.1")),
    ("LGPL-3.0", _GNU.format(subject="this library", name="Lesser General Public License", version="3")),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
]

#: Full texts, kept in the folder licence_texts, and a phrase near the beginning of each.
FULL_TEXTS: dict[str, str] = {
    "AGPL-3.0": "everyone is permitted to",
    "Apache-2.0": "terms and conditions for",
    "BSD-2-Clause": "redistribution and use in",
    "BSD-3-Clause": "redistribution and use in",
    "CC0-1.0": "laws of most jurisdictions",
    "GPL-2.0": "everyone is permitted to",
    "GPL-3.0": "everyone is permitted to",
    "ISC": "permission to use copy",
    "LGPL-2.1": "everyone is permitted to",
    "LGPL-3.0": "everyone is permitted to",
    "MIT": "permission is hereby granted",
    "MPL-2.0": "means each individual or",
}

#: Words of a notice or header that its windows are laid around.
_TELLING = ["license", "licensed", "domain"]
#: Stands for the comparison of a whole file.
_ALL = "*"
_WORD = r"[a-z]+|[0-9]+(?:\.[0-9]+)*"
_SPEAKS = r"(?i)licen[cs]e|public domain"
#: Every file that has a telling word or phrase contains one of these.
_WORTH_READING = r"(?i)licen[cs]e|public[^a-z]+domain|permission|redistribution"
_LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|unlicense)[^/]*$"

def scan_licences(files: DataFrame, path: str = "path", text: str = "text", into: str = "licence") -> DataFrame:
    """Add the struct column ``into``: ``own`` licence, ``similarity``, ``effective`` licence and ``inherited_from``.

    ``inherited_from`` is the directory whose licence file applies, or null. A column ``into`` is replaced.
    """
    files = files.drop(into)
    p = unused_prefix(files)
    words = F.regexp_extract_all(F.replace(F.lower(text), F.lit("licence"), F.lit("license")), F.lit(_WORD), F.lit(0))
    read = F.when(F.col(text).rlike(_WORTH_READING), words)
    named = F.coalesce(F.col(path).rlike(_LICENCE_FILE), F.lit(False))
    found = files.withColumn(p + "words", computed_once(F.coalesce(read, F.array().cast("array<string>"))))
    found = found.join(F.broadcast(_templates(files.sparkSession).toDF(p + "row")), F.size(p + "words") > 0, "left")
    found = found.withColumn(p + "best", computed_once(_best_template(F.col(p + "words"), named, F.col(p + "row")))).drop(p + "row")
    lines = F.array_join(F.filter(F.split(F.col(text), "\n"), lambda x: x.rlike(_SPEAKS)), " ")
    count = lambda x: F.size(F.regexp_extract_all(x, F.lit(r"[^ \t-\r]+"), 0))
    mostly = (2 * F.col(p + "best.size") >= F.size(p + "words")) | (2 * count(lines) >= count(F.col(text)))
    found = found.withColumns({p + "states": F.col(p + "best").isNotNull() & (named | mostly), p + "dir": F.regexp_extract(path, r"^(.*)/[^/]*$", 1)}).drop(p + "words")
    stated = (
        found.where(F.col(p + "states") & F.col(path).isNotNull())
        .groupBy(F.col(p + "dir").alias("dir"))
        .agg(F.min(F.struct(F.col(path).alias("path"), F.col(p + "best.name").alias("name"))).alias("file"))
        .select("dir", "file.name")
    )
    below = files.where(F.col(path).isNotNull()).select(F.regexp_extract(path, r"^(.*)/[^/]*$", 1).alias("below")).distinct()
    above = _nearest(below, stated)
    place = F.when(F.col(path).isNotNull(), F.col(p + "dir"))
    joined = found.join(above.toDF(p + "below", p + "from", p + "name"), place == F.col(p + "below"), "left")
    own = F.col(p + "best.name")
    result = F.struct(
        own.alias("own"),
        F.col(p + "best.cosine").alias("similarity"),
        F.coalesce(own, F.col(p + "name")).alias("effective"),
        F.when(own.isNull(), F.col(p + "from")).alias("inherited_from"),
    )
    return joined.select(*files.columns, result.alias(into))


def _nearest(directories: DataFrame, stated: DataFrame) -> DataFrame:
    """For each directory the nearest one at or above it with a licence: (below, from, name)."""
    parts = F.split("below", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    steps = directories.select("below", F.posexplode(F.array_distinct(above)).alias("depth", "dir"))
    return (
        steps.join(stated, "dir")
        .groupBy("below")
        .agg(F.max(F.struct("depth", "dir", "name")).alias("nearest"))
        .select("below", F.col("nearest.dir").alias("from"), F.col("nearest.name").alias("name"))
    )


def _words(text: str) -> list[str]:
    return re.findall(_WORD, text.lower().replace("licence", "license"))


def _table(values: dict[str, float]) -> list[dict[str, float]]:
    """The values in small maps, since Spark searches a map from its beginning."""
    maps = [{} for _ in values]
    for word, value in values.items():
        maps[zlib.crc32(word.encode()) % len(maps)][word] = value
    return maps


def _look_up(table: Column, word: Column) -> Column:
    return F.try_element_at(F.get(table, F.crc32(word.cast("binary")) % F.size(table)), word)


def _templates(spark: SparkSession) -> DataFrame:
    """One row: ``rarity``, the weights of all words, ``other``, that of any other word, and ``templates``, each once for every place in it to lay a window around."""
    folder = package_files("freightline.llm") / "licence_texts"
    full = {name: (folder / f"{name}.txt").read_text(encoding="utf-8") for name in FULL_TEXTS}
    notices = NOTICES + [(name, f"SPDX-License-Identifier: {name}") for name in sorted({*full, *(name for name, _ in NOTICES)})]
    texts = [(rank, name, _words(text)) for rank, kind in enumerate([notices, HEADERS, list(full.items())]) for name, text in kind]
    seen = Counter(word for _, _, words in texts for word in set(words))
    weight = lambda n: math.log((1 + len(texts)) / (1 + n)) + 1
    rarity = {word: weight(n) for word, n in sorted(seen.items())}
    templates = []
    for rank, name, words in texts:
        counts = Counter(words)
        norm = math.sqrt(sum((n * rarity[word]) ** 2 for word, n in counts.items()))
        products = _table({word: n * rarity[word] ** 2 / norm for word, n in counts.items()})
        if rank == 2:
            places = [i for i in range(len(words)) if " ".join(words[i : i + 4]) == FULL_TEXTS[name]][:1]
        else:
            places = [i for i, word in enumerate(words) if word in _TELLING][: None if rank == 0 else 1]
        cue = FULL_TEXTS[name] if rank == 2 else ""
        templates += [{"rank": rank, "name": name, "cue": cue, "before": i, "size": len(words), "products": products} for i in places]
    table = "array<map<string,double>>"
    template = f"struct<rank:int,name:string,cue:string,before:int,size:int,products:{table}>"
    row = json.dumps({"rarity": _table(rarity), "other": weight(0), "templates": templates})
    return spark.range(0, 1, 1, 1).select(F.from_json(F.lit(row), f"struct<rarity:{table},other:double,templates:array<{template}>>").alias("row"))


def _best_template(words: Column, whole: Column, row: Column) -> Column:
    """The template that matches best: (rank, cosine, name, size of the window), or null. ``whole``: compare all words, too."""
    rarity, other, templates = row["rarity"], row["other"], row["templates"]
    phrases = sorted(set(FULL_TEXTS.values()))

    def cue(i: Column) -> Column:
        word = F.get(words, i - 1)
        phrase = F.array_join(F.slice(words, i, 4), " ")
        return F.when(word.isin(_TELLING), "").when(word.isin(sorted({x.split()[0] for x in phrases})) & phrase.isin(phrases), phrase)

    def length(window: Column) -> Column:
        """The norm of a window's vector; the n-th occurrence of a word adds 2n - 1 squares of its weight."""
        start = F.struct(F.lit("").alias("word"), F.lit(0).alias("n"), F.lit(0.0).alias("sum"))

        def add(a: Column, word: Column) -> Column:
            n = F.when(a["word"] == word, a["n"]).otherwise(0)
            return F.struct(word.alias("word"), (n + 1).alias("n"), (a["sum"] + (2 * n + 1) * F.pow(F.coalesce(_look_up(rarity, word), other), F.lit(2.0))).alias("sum"))

        return F.aggregate(F.sort_array(window), start, add, lambda a: F.sqrt(a["sum"]))

    def compare(window: Column, t: Column) -> Column:
        dot = F.aggregate(window, F.lit(0.0), lambda a, word: a + F.coalesce(_look_up(t["products"], word), F.lit(0.0)))
        return F.struct(t["rank"].alias("rank"), (dot / length(window)).alias("cosine"), t["name"].alias("name"), F.size(window).alias("size"))

    def around(spot: Column) -> Column:
        all_words = spot["cue"] == _ALL
        first = lambda t: F.greatest(F.lit(1), spot["at"] - t["before"])
        window = lambda t: F.when(all_words, words).otherwise(F.slice(words, first(t), spot["at"] - t["before"] + t["size"] - first(t)))
        fits = lambda t: (t["cue"] == spot["cue"]) | (all_words & (t["rank"] == 2))
        return F.transform(F.filter(templates, fits), lambda t: compare(window(t), t))

    places = F.when(F.size(words) > 0, F.sequence(F.lit(1), F.size(words))).otherwise(F.array().cast("array<int>"))
    spots = F.filter(F.transform(places, lambda i: F.struct(i.alias("at"), cue(i).alias("cue"))), lambda s: s["cue"].isNotNull())
    spots = F.when(whole & (F.size(words) > 0), F.array_append(spots, F.struct(F.lit(1).alias("at"), F.lit(_ALL).alias("cue")))).otherwise(spots)
    return F.array_max(F.filter(F.flatten(F.transform(spots, around)), lambda n: n["cosine"] >= MIN_COSINE))
