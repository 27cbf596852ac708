from __future__ import annotations

import textwrap

from pricewright.llm import jobs
from pricewright.llm.license_texts import ALL_RIGHTS_RESERVED, FULL_TEXTS
from pricewright.llm.licenses import read_license_texts, scan_licenses
from tests.llm.building import EDGE_CASE_TEXTS, collect_sorted, make_documents_df

MIT = FULL_TEXTS["MIT"]
BSD = FULL_TEXTS["BSD-3-Clause"]


def collect_license_results(spark, texts, catalogue=None):
    rows = collect_sorted(scan_licenses(make_documents_df(spark, texts), catalogue))
    return [
        (row["licenses"], row["license_category"], row["is_license_text"])
        for row in rows
    ]


def test_matching_ignores_formatting_case_copyright_lines_and_spelling_variants(spark):
    commented = textwrap.indent(
        f"© 2019 Made-up Ltd\n\n{textwrap.fill(MIT, 31)}", " * "
    )
    british = (
        MIT.replace("sublicense", "sub-licence")
        .replace('"', "”")
        .upper()
        .replace("\n", "\r\n")
    )
    texts = [
        f"The MIT License (MIT)\n\nCopyright (c) 2021 A. Nobody\n\n{MIT}\n",
        f"/*\n{commented}\n */",
        british,
    ]
    bulleted = (
        BSD.replace("1.", "*")
        .replace("2.", "(b)")
        .replace("3.", "iii.")
        .replace("HOLDER OR", "OWNER OR")
    )
    texts.append(
        f"Copyright 2001-2005 Made-up Ltd.\nAll rights reserved.\n\n{bulleted}"
    )
    assert collect_license_results(spark, texts) == [
        ([name], "permissive", True) for name in ("MIT", "MIT", "MIT", "BSD-3-Clause")
    ]


def test_modified_licenses_mentions_and_edge_cases_do_not_match(spark):
    near_misses = [
        MIT.replace("free of charge", "for a fee"),
        MIT[:-40],
        "This is not released under the MIT License.",
    ]
    assert collect_license_results(spark, near_misses + EDGE_CASE_TEXTS) == [
        ([], None, False)
    ] * (3 + len(EDGE_CASE_TEXTS))


def test_detects_notices_within_longer_texts(spark):
    texts = [
        "Some prose.\n" * 50_000
        + "Licenced under CC BY-NC 4.0\nreleased under the MIT license",
        f"import this\n\n{FULL_TEXTS['MPL-2.0']}\n\nAll rights reserved.",
        "Some prose.\nCopyright © 2020 Made-up Ltd. All Rights Reserved.",
    ]
    assert collect_license_results(spark, texts) == [
        (["CC-BY-NC-4.0", "MIT"], "restricted", False),
        (["MPL-2.0"], "copyleft", False),
        ([ALL_RIGHTS_RESERVED], "restricted", False),
    ]


def test_reads_custom_catalogue_from_files(spark, tmp_path):
    for name in ("House-1.0.txt", "Twin.txt"):
        (tmp_path / name).write_text(
            "Copyright <year> <owner>\nUse it, whilst you can."
        )
    (tmp_path / "Blank.txt").write_text("---")
    catalogue = read_license_texts(spark, str(tmp_path))
    actual = collect_license_results(
        spark, ["USE IT WHILE YOU CAN", MIT, "All rights reserved"], catalogue
    )
    assert actual == [
        (["House-1.0", "Twin"], "unclassified", True),
        ([], None, False),
        ([], None, False),
    ]


def test_license_job_detects_every_notice_without_python_udfs(spark, medium_data):
    licenses_df = jobs.document_licenses(spark, medium_data)
    plan = licenses_df._jdf.queryExecution().executedPlan().toString()
    assert not any(name in plan for name in ("Python", "Arrow", "Pandas"))
    for doc, row in zip(
        collect_sorted(jobs.documents(spark, medium_data)),
        collect_sorted(licenses_df),
        strict=True,
    ):
        assert bool(row["licenses"]) == any(
            word in doc["text"].lower() for word in ("license", "rights reserved")
        )
