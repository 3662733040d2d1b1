"""Find licence statements in documents and name their families.

Texts are cut into sentences, which may run over line breaks but not over blank lines.
Those that hold a licence term or word pairs of a licence text are scored
by a sparse logistic regression on word n-grams. A sentence names a family if the odds of
that family against none pass a threshold set on statements that are no licences, and if
the wording of one of its templates is there. One sentence can name several families.
"""

from __future__ import annotations

import math
import re

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnscope.llm.common import read_table

TERM = r"licen[cs]|copyright|public domain|warranty"
UNKNOWN = "unknown"
# Before a line without letters or digits, and after a full stop that a small letter or digit does not follow.
SENTENCE_EDGE = r"(?=\n[^\p{L}\p{N}\n]*\n)|(?<=[.!?])(?=\s+[^\s\p{Ll}\p{N}])"
# Licence statements by family: headers and notices of projects, then headings and sentences of the licence texts.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the MIT license."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "This file is distributed under the Apache License 2.0"),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL", "Distributed under the terms of the GNU General Public License version 2 or later"),
    ("GPL", "SPDX-License-Identifier: GPL-3.0-or-later"),
    ("LGPL", "Licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL", "SPDX-License-Identifier: LGPL-2.1"),
    ("BSD", "Released under the BSD 3-Clause License."),
    ("BSD", "Use of this source code is governed by a BSD-style license"),
    ("BSD", "SPDX-License-Identifier: BSD-3-Clause"),
    ("MPL", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL", "SPDX-License-Identifier: MPL-2.0"),
    ("CC", "Licensed under CC BY-NC 4.0."),
    ("CC", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC", "SPDX-License-Identifier: CC-BY-4.0"),
    ("MIT", "MIT License"),
    ("MIT", "The MIT License (MIT)"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("MIT", "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."),
    ("MIT", "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."),
    ("MIT", "IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."),
    ("Apache-2.0", "Apache License"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("Apache-2.0", "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("Apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."),
    ("Apache-2.0", "See the License for the specific language governing permissions and limitations under the License."),
    ("Apache-2.0", "Subject to the terms and conditions of this License, each Contributor hereby grants to You a perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright license to reproduce, prepare Derivative Works of, publicly display, publicly perform, sublicense, and distribute the Work and such Derivative Works in Source or Object form."),
    ("GPL", "GNU GENERAL PUBLIC LICENSE"),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL", "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."),
    ("GPL", "You should have received a copy of the GNU General Public License along with this program."),
    ("GPL", "The GNU General Public License is a free, copyleft license for software and other kinds of works."),
    ("LGPL", "GNU LESSER GENERAL PUBLIC LICENSE"),
    ("LGPL", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("LGPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL", "This library is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."),
    ("LGPL", "You should have received a copy of the GNU Lesser General Public License along with this library."),
    ("BSD", "BSD 3-Clause License"),
    ("BSD", "BSD 2-Clause License"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("BSD", "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."),
    ("BSD", "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."),
    ("BSD", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("BSD", "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."),
    ("BSD", "IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."),
    ("MPL", "Mozilla Public License Version 2.0"),
    ("MPL", "If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("CC", "Creative Commons Attribution 4.0 International Public License"),
    ("CC", "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of this Creative Commons Attribution 4.0 International Public License (\"Public License\")."),
]
# Sentences with the same terms that grant no known licence.
OTHERS = [
    "The driver showed a valid licence to the officer.",
    "A fishing license costs ten dollars a year.",
    "Copyright 2020 by the author. All rights reserved.",
    "The warranty covers parts for two years.",
    "You need a license to sell food here.",
    "The old songs are in the public domain.",
    "The company will license the software to schools.",
    "Read the license agreement before you install the product.",
    "Her licence was renewed under the new rules.",
    "The copyright notice must not be removed.",
]


def words_of(text: Column) -> Column:
    """Lower-case words of letters and digits."""
    return F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda w: w != "")


def ngrams(words: Column, size: int) -> Column:
    """Runs of ``size`` words joined by spaces."""
    def runs(own: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.greatest(F.size(own) - size + 1, F.lit(1))), lambda i: F.array_join(F.slice(own, i, size), " "))

    return F.transform(F.array(words), runs)[0]  # as a lambda's argument the words are worked out once, not for each run


def licence_ngrams(text: Column) -> Column:
    """The distinct n-grams of two to four words."""
    return F.array_distinct(F.concat(*[ngrams(words_of(text), n) for n in range(2, 5)]))


def runs_of(text: str, *sizes: int) -> set[str]:
    """The runs of so many words in a template."""
    words = re.findall("[a-z0-9]+", text.lower())
    return {" ".join(words[i : i + n]) for n in sizes for i in range(len(words) - n + 1)}


def peculiar_runs() -> list[tuple[str, set[str], set[str]]]:
    """Per template: its family, its word pairs, and its runs of two or three words that no other family's templates hold."""
    held = {family: set().union(*(runs_of(text, 2, 3) for name, text in TEMPLATES if name == family)) for family, _ in TEMPLATES}
    return [(name, runs_of(text, 2), runs_of(text, 2, 3).difference(*(runs for family, runs in held.items() if family != name))) for name, text in TEMPLATES]


def licence_cue(least: float = 0.6) -> str:
    """A pattern for lower-case text that fits wherever a licence term stands or ``least`` of a template's word pairs do.

    Of each template it holds just so many pairs that one of them must be there, terms and long words first.
    """
    follow: dict[str, dict[str, set[str]]] = {}
    for _, pairs, _ in peculiar_runs():
        ordered = sorted(pairs, key=lambda pair: (re.search(TERM, pair) is None, -len(pair), pair))
        for pair in ordered[: len(pairs) - math.ceil(least * len(pairs)) + 1]:
            if not re.search(TERM, pair):
                first, second = pair.split()
                follow.setdefault(first[0], {}).setdefault(first[1:], set()).add(second)
    words = [f"{letter}(?:{'|'.join(f'{rest}[^a-z0-9]+(?:{chr(124).join(sorted(seconds))})' for rest, seconds in sorted(rests.items()))})" for letter, rests in sorted(follow.items())]
    return rf"{TERM}|\b(?:{'|'.join(words)})\b"


def train_license_model(spark: SparkSession) -> tuple[CountVectorizerModel, LogisticRegressionModel, float]:
    """The n-gram vocabulary, the classifier, and the odds that a family must pass.

    Trained on the statements above, each also without its first or last words, and on
    licence statements that run into a sentence that is none. The threshold lies above
    what any family gets for a sentence that is no licence.
    """
    rows = [(family, text) for family, text in TEMPLATES + [(UNKNOWN, text) for text in OTHERS]]
    cut = [(family, " ".join(text.split()[a:b])) for family, text in rows for a, b in ((0, None), (1, None), (0, -1)) if len(text.split()) > 4 or (a, b) == (0, None)]
    cut += [(family, f"{text} {OTHERS[k % len(OTHERS)]}") for k, (family, text) in enumerate(TEMPLATES)]
    labels = sorted({family for family, _ in rows})
    labelled = spark.createDataFrame([(float(labels.index(f)), text) for f, text in cut], "label double, text string").coalesce(1)
    labelled = labelled.withColumn("grams", licence_ngrams(F.col("text"))).cache()
    vocabulary = CountVectorizer(inputCol="grams", outputCol="features", binary=True).fit(labelled)
    train = vocabulary.transform(labelled)
    model = LogisticRegression(regParam=0.003, elasticNetParam=0.5, maxIter=60, family="multinomial", standardization=False).fit(train)
    others = model.transform(train.where(F.col("label") == labels.index(UNKNOWN)))
    most = others.agg(F.max(F.greatest(*[odds_of(labels, family) for family in labels if family != UNKNOWN]))).first()[0]
    labelled.unpersist()
    return vocabulary, model, max(0.3, min(0.9, most * 1.1))


def odds_of(labels: list[str], family: str) -> Column:
    """The probability of a family where only it and no licence are in question."""
    p = vector_to_array("probability")
    return p[labels.index(family)] / (p[labels.index(family)] + p[labels.index(UNKNOWN)])


def has_template(runs: Column, family: str, least: float = 0.6) -> Column:
    """Whether ``least`` of the word pairs of one template of the family are among the runs, and half of its peculiar runs."""
    confirmed = F.lit(False)
    for name, pairs, own in peculiar_runs():
        if name == family and own:
            held = [F.size(F.array_intersect(runs, F.array(*map(F.lit, sorted(part))))) for part in (own, pairs)]
            confirmed = confirmed | ((held[0] >= 0.5 * len(own)) & (held[1] >= least * len(pairs)))
    return confirmed


def scan_licenses(docs: DataFrame) -> DataFrame:
    """(doc_id, families, statements): licence families of each document and its statements (line, family, probability).

    A statement is a sentence, at the line where it begins. ``families`` holds ``unknown``
    where a licence term stands in wording of no known family. A null text or one without
    licence terms or wording has empty lists. Every row is judged by its own text, also where
    ids or whole rows repeat.
    """
    vocabulary, model, threshold = train_license_model(docs.sparkSession)
    labels = sorted({UNKNOWN} | {family for family, _ in TEMPLATES})
    cue = licence_cue()
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    row = ["doc_id", "text_key"]
    sentences = texts.where(F.lower("text").rlike(cue)).select(*row, F.posexplode(F.split("text", SENTENCE_EDGE)).alias("at", "sentence"))
    cued = F.lower("sentence").rlike(cue)
    breaks = F.length("sentence") - F.length(F.replace("sentence", F.lit("\n"), F.lit("")))
    leading = F.length(F.regexp_replace(F.regexp_extract("sentence", r"^\s*", 0), r"[^\n]", ""))
    before = Window.partitionBy(*row).orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    placed = sentences.select(*row, "at", breaks.alias("breaks"), leading.alias("leading"), F.when(cued, F.col("sentence")).alias("sentence"))
    placed = placed.repartition(*row).dropDuplicates([*row, "at"])  # repeated rows count their lines once
    placed = placed.withColumn("line", (F.coalesce(F.sum("breaks").over(before), F.lit(0)) + F.col("leading") + 1).cast("int")).where("sentence is not null")
    scored = model.transform(vocabulary.transform(placed.withColumn("grams", licence_ngrams(F.col("sentence")))))
    best = F.array_max(vector_to_array("probability"))
    named = F.filter(
        F.array(*[F.when((odds_of(labels, f) >= threshold) & has_template(F.col("grams"), f), F.struct("line", F.lit(f).alias("family"), odds_of(labels, f).alias("probability"))) for f in labels if f != UNKNOWN]),
        lambda x: x.isNotNull(),
    )
    unknown = F.when(F.lower("sentence").rlike(TERM), F.array(F.struct("line", F.lit(UNKNOWN).alias("family"), best.alias("probability"))))
    found = scored.select(*row, "line", "sentence", "probability", named.alias("named")).select(*row, F.explode(F.when(F.size("named") > 0, F.col("named")).otherwise(unknown)).alias("statement"))
    found = found.groupBy(*row).agg(F.array_sort(F.collect_list("statement")).alias("statements"))
    none = "cast(array() as array<struct<line:int,family:string,probability:double>>)"
    same = (F.col("d.doc_id").eqNullSafe(F.col("f.doc_id"))) & (F.col("d.text_key") == F.col("f.text_key"))
    return texts.select(*row).alias("d").join(found.alias("f"), same, "left").select("d.doc_id", "f.statements").withColumn("statements", F.coalesce("statements", F.expr(none))).select(
        "doc_id", F.array_sort(F.array_distinct("statements.family")).alias("families"), "statements"
    )


def license_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence families that every document names."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))
