"""Tests for license matching and inheritance. All projects and authors are synthetic."""

import textwrap

from pyspark.sql.functions import concat, lit

from reelstar.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from reelstar.llm.licenses import UNRECOGNISED, builtin_templates, scan_licenses
from reelstar.llm.tables import read_corpus_table
from tests.llm.corpus import generate_text, read_rows
from tests.support import in_order, get_physical_plan, rows_of

NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": ALL_RIGHTS_RESERVED,
}


def get_license_text(spdx):
    return max((text for name, text in TEMPLATES if name == spdx), key=len)


def run_license_scan(spark, files, templates_df=None):
    rows = [(doc_id, *file) for doc_id, file in enumerate(files)]
    files_df = spark.createDataFrame(rows, "doc_id long, path string, text string")
    return sorted(
        scan_licenses(files_df, templates_df or builtin_templates(spark)).collect()
    )


def test_detects_license_notices_without_false_positives(spark, corpus):
    files_df = read_corpus_table(spark, corpus).withColumn(
        "path", concat("source", lit("/a.txt"))
    )
    result_df = scan_licenses(files_df, builtin_templates(spark))
    assert rows_of(result_df.select("doc_id", "license")) == in_order(
        (
            n,
            next(
                (spdx for notice, spdx in NOTICES.items() if notice in (text or "")),
                None,
            ),
        )
        for n, text, *_ in read_rows(corpus)
    )
    assert "Python" not in get_physical_plan(
        result_df
    ) and "Cartesian" not in get_physical_plan(result_df)


def test_distinguishes_similar_licenses_in_reflowed_headers(spark):
    def build_source_file(license_text):
        comment = textwrap.indent(textwrap.fill(license_text.strip(), 76), " * ")
        return f"/* Copyright (c) 2031 Ann Other. All rights reserved.\n *\n{comment}\n */\nint x;"

    spdx_ids = [
        "MIT",
        "ISC",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "Apache-2.0",
        "MPL-2.0",
        "GPL-2.0",
    ]
    spdx_ids += [
        "GPL-3.0",
        "LGPL-2.1",
        "LGPL-3.0",
        "AGPL-3.0",
        "CC-BY-4.0",
        "CC-BY-NC-SA-4.0",
    ]
    cases = {build_source_file(get_license_text(spdx)): spdx for spdx in spdx_ids} | {
        f"{generate_text(1, 50_000)}\n# SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause",
        "The pilot lost a licence after flying under the bridge without permission.": None,
        "licence\n" * 30_000: None,
    }
    results = run_license_scan(spark, [("a.c", text) for text in cases])
    assert [row.license for row in results] == list(cases.values())


def test_files_inherit_from_nearest_ancestor_license_file(spark):
    files = [
        ("LICENSE", get_license_text("MIT"), "MIT", None),
        ("main.c", "int x;", "MIT", "LICENSE"),
        ("vendor/COPYING.txt", get_license_text("GPL-2.0"), "GPL-2.0", None),
        ("vendor/LICENSE", "Ask us.", UNRECOGNISED, None),
        ("./vendor//deep/er/x.c", None, "GPL-2.0", "vendor/COPYING.txt"),
        ("vendor/own.c", "// SPDX-License-Identifier: ISC", "ISC", None),
        ("vendored/x.c", "", "MIT", "LICENSE"),
        ("vendored/license.py", "Licensed under the ISC License", "ISC", None),
        ("closed/LICENCE.md", None, UNRECOGNISED, None),
        ("closed/x.c", "int x;", UNRECOGNISED, "closed/LICENCE.md"),
        (None, "int x;", None, None),
    ]
    results = run_license_scan(spark, [file[:2] for file in files])
    assert [(row.license, row.inherited_from) for row in results] == [
        file[2:] for file in files
    ]


def test_uses_cosine_similarity_of_unigrams_and_bigrams(spark):
    """With one template, all terms have equal weight. The texts have 7 and 5 terms and share 5."""
    templates_df = spark.createDataFrame(
        [("Own", "our own license")], "license string, text string"
    )
    (result,) = run_license_scan(spark, [("a", "Our own license, today")], templates_df)
    assert (result.license, result.similarity) == ("Own", round(5 / 35**0.5, 6))
