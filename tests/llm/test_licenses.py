"""Test license detection on small file trees. All copyright holders and code are synthetic."""

import math
import re
import textwrap

import pytest

from brewtally.llm import licenses
from brewtally.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from brewtally.llm.licenses import scan_licenses
from brewtally.llm.runtime import settle
from tests.building import make_dataframe
from tests.comparing import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, with_clashing_columns


def scan(spark, rows, **options):
    files = make_dataframe(spark, "doc_id long, path string, text string", rows)
    return scan_licenses(with_clashing_columns(files), **options)


def license_text(name, prefix=""):
    lines = textwrap.wrap(" ".join(TEMPLATES[name][0].split()), 60)
    lines = ["Copyright (c) 2024 Example Holder. All rights reserved.", "", *lines]
    return "".join(f"{prefix}{line}\n" for line in lines)


def test_detects_every_license_from_header_and_spdx_tag(spark):
    texts = [
        (name, text)
        for name in TEMPLATES
        for text in (
            license_text(name, "# ") + "x = 1",
            f"// SPDX-License-Identifier: {name}\nint x;",
        )
    ]
    result = scan(spark, [(i, f"{i}.src", text) for i, (_, text) in enumerate(texts)])
    assert_rows(
        result, "doc_id license", [(i, name) for i, (name, _) in enumerate(texts)]
    )


def test_detects_every_license_in_wrapped_plain_text(spark):
    filler = "\n".join(
        f"Step {i} of this software is to copy part{i}." for i in range(60)
    )
    texts = []
    for name, (template, *_) in TEMPLATES.items():
        normalized = " ".join(template.split())
        paragraphs = "\n\n".join(
            textwrap.fill(chunk, 78) for chunk in textwrap.wrap(normalized, 120)
        )
        texts += [
            (name, license_text(name)),
            (name, f"{filler}\n{textwrap.fill(normalized, 78)}\n{filler}"),
            (name, f"{filler}\n\nAll rights reserved.\n\n{paragraphs}\n\n{filler}"),
        ]
    texts.append(
        (
            "GPL-3.0",
            f"GNU Affero General Public License\n{filler}\n{license_text('GPL-3.0')}",
        )
    )
    result = scan(spark, [(i, "README", text) for i, (_, text) in enumerate(texts)])
    expected = [
        (i, name, 1.0)
        for i, (name, _) in enumerate(texts)
        if name != ALL_RIGHTS_RESERVED
    ]
    assert_rows(
        result.filter(result.license != ALL_RIGHTS_RESERVED),
        "doc_id license cosine",
        expected,
    )
    assert_rows(
        result, "doc_id license", [(i, name) for i, (name, _) in enumerate(texts)]
    )


def test_detects_embedded_short_notices_and_ignores_unrelated_mentions(spark):
    notices = {
        "Released under the MIT License.": "MIT",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "All rights reserved.": ALL_RIGHTS_RESERVED,
        "She renewed her driving licence and asked for permission to park.": None,
    }
    filler = "some words\n" * 5000
    result = scan(
        spark,
        [
            (i, "a.txt", f"{filler}{notice}\n{filler}")
            for i, notice in enumerate(notices)
        ],
    )
    assert_rows(result, "doc_id license", list(enumerate(notices.values())))


def test_detects_notices_without_license_keyword(spark):
    notices = {
        "Released under CC-BY-NC 4.0.": "CC-BY-NC-4.0",
        "CC-BY-SA-4.0": "CC-BY-SA-4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International": "CC-BY-NC-4.0",
        "Released under BSD 3-Clause": "BSD-3-Clause",
        "Released under MIT.": "MIT",
    }
    files = [("LICENSE", "ISC License", "ISC", "licence_file")]
    files += [
        ("CHANGES", "Version 2\n\nVersion 2.0\n\n# Version 2.1", "ISC", "inherited")
    ]
    for i, (text, name) in enumerate(notices.items()):
        files += [
            (f"{i}.txt", f"some words\n{text}\nmore words", name, "header"),
            (f"{i}/LICENSE", text, name, "licence_file"),
            (f"{i}/a.txt", "some words", name, "inherited"),
        ]
    result = scan(spark, [(1, path, text) for path, text, *_ in files])
    assert_rows(
        result,
        "path license basis",
        [(path, *license_info) for path, _, *license_info in files],
    )


def test_scoring_respects_custom_templates_and_min_cosine(spark):
    rows = [(1, "a", "For our staff only."), (2, "b", "our"), (3, "c", "other words")]
    result = scan(
        spark, rows, templates={"House": ["for our staff only"]}, min_cosine=0.37
    )
    assert_rows(result, "doc_id license", [(1, "House"), (2, "House"), (3, None)])


def test_files_inherit_from_nearest_license_file(spark):
    bsd = f"/*\n{license_text('BSD-3-Clause', ' * ')} */\nint x;"
    files = [
        ("app/LICENSE", license_text("MIT"), "MIT", "licence_file", "app/LICENSE"),
        ("app/a.c", "int a;", "MIT", "inherited", "app/LICENSE"),
        ("/app/./x//y/b.c", None, "MIT", "inherited", "app/LICENSE"),
        ("app/own.c", bsd, "BSD-3-Clause", "header", "app/own.c"),
        (
            "app/lib/COPYING",
            license_text("GPL-2.0"),
            "GPL-2.0",
            "licence_file",
            "app/lib/COPYING",
        ),
        ("app/lib/deep/c.c", "", "GPL-2.0", "inherited", "app/lib/COPYING"),
        ("app/library/license.py", "pass", "MIT", "inherited", "app/LICENSE"),
        (
            "app/odd/licence.md",
            "Ask first.",
            "NOASSERTION",
            "licence_file",
            "app/odd/licence.md",
        ),
        ("app/odd/d.c", "", "NOASSERTION", "inherited", "app/odd/licence.md"),
        ("apple/e.c", "", None, "none", None),
    ]
    large_dir_files = [
        (f"app/many/{i}.c", "", "MIT", "inherited", "app/LICENSE") for i in range(600)
    ]
    result = scan(
        spark, [(1, path, text) for path, text, *_ in files + large_dir_files]
    )
    expected = [
        (path, *license_info) for path, _, *license_info in files + large_dir_files
    ]
    assert_rows(result, "path license basis declared_in", expected)


def test_edge_case_rows_with_tied_custom_templates(spark):
    templates = {"A": ["house licence"], "B": ["house licence"]}
    rows = [
        (None, "LICENSE", "House Licence"),
        (1, None, ""),
        *((2, "a", text) for text in EDGE_CASE_TEXTS),
    ]
    expected = [
        (None, "B", 1.0),
        (1, None, None),
        *[(2, "B", 1.0)] * len(EDGE_CASE_TEXTS),
    ]
    assert_rows(
        scan(spark, rows, templates=templates), "doc_id license cosine", expected
    )


def test_empty_table(spark):
    assert scan(spark, []).isEmpty()


def test_repeated_and_unknown_terms_are_weighted_without_term_shuffle(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(licenses, "settle", lambda df: df.explain() or settle(df))
    rows = [(i, "LICENSE", "house rules house rules apply") for i in range(2)]
    result = scan(spark, rows, templates={"House": ["house rules"]}).collect()
    # The template's three terms occur twice each, and three unknown terms occur once.
    tf_weight = 1 + math.log(2)
    assert [row.cosine for row in result] == pytest.approx(
        [tf_weight / math.hypot(tf_weight, 1)] * 2
    )
    shuffles = re.findall(
        r"Exchange hashpartitioning\((.*notice#.*)", capsys.readouterr().out
    )
    assert shuffles and not any(
        re.search("term#|template#|_grouping", shuffle) for shuffle in shuffles
    )
