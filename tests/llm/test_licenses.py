"""Tests for license detection on common notices. Copyright holders and projects are fictional."""

from itertools import product

from cabcarbon.llm import licenses
from tests.compare import assert_same_rows, get_executed_plan
from tests.llm.made_up import (
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)

BSD = [
    "Redistribution and use in source and binary forms, with or without\n# modification, are "
    "permitted provided that the following conditions are met:",
    "1. Redistributions of source code must retain the above copyright notice.",
    "2. Redistributions in binary form must reproduce the above copyright notice.",
    "3. All advertising materials must display the following acknowledgement: by Someone.",
    "4. Neither the name of Someone Inc. nor the names of its contributors may be used to\n"
    "# endorse or promote products derived from this software without permission.",
]
MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of it."
MIT_NOTICE = (
    "The above copyright notice and this permission notice shall be included in copies."
)
ISC_GRANT = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose"
)

LICENSE_DECLARATIONS = {
    'Licensed under the Apache License, Version 2.0 (the "License");': ["apache-2.0"],
    "no stop before it |\nRELEASED UNDER THE MIT LICENCE": ["mit"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "gpl-3.0"
    ],
    "/* You can redistribute it and/or modify\n * it under the terms of the GNU Lesser General\n"
    " * Public License as published by the Free Software Foundation; either version 2.1 of the\n"
    " * License, or (at your option) any later version. */": ["lgpl-2.1-or-later"],
    "Distributed under GPLv2+.": ["gpl-2.0-or-later"],
    "This file is subject to the terms of the Mozilla Public License, v. 2.0.": [
        "mpl-2.0"
    ],
    "This file is subject to the terms of the MPL 2.0.": ["mpl-2.0"],
    "Use is governed by the EPL-2.0.": ["epl-2.0"],
    "Use it as provided by the MIT License or the ISC License.": ["isc", "mit"],
    "A simple book on the subject, published by MIT Press.": [],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc-4.0"],
    "Available under a Creative Commons Attribution-ShareAlike 3.0 License.": [
        "cc-by-sa-3.0"
    ],
    "// SPDX-License-Identifier: MIT OR Apache-2.0\nfn main": ["apache-2.0", "mit"],
    "// SPDX-License-Identifier: BSD-3-Clause": ["bsd-3-clause"],
    "The MIT License\n\nReleased under the MIT License. Licensed under CC0.": [
        "cc0",
        "mit",
    ],
    "\n# ".join(BSD): ["bsd-4-clause"],
    "\n# ".join(["All rights reserved.", *BSD[:3], BSD[4]]): ["bsd-3-clause"],
    "\n# ".join(BSD[:3]): ["bsd-2-clause"],
    "\n# ".join([BSD[0], BSD[2], BSD[1]]): [],
    f"{MIT_GRANT}\n\n{MIT_NOTICE}": ["mit"],
    f"{MIT_NOTICE}\n\n{MIT_GRANT}": [],
    f"{MIT_GRANT} IT IS PROVIDED WITHOUT WARRANTY.": ["mit-0"],
    f"{ISC_GRANT}, provided that the above copyright notice and this permission notice appear.": [
        "isc"
    ],
    f"{ISC_GRANT} is hereby granted.": ["0bsd"],
    "This is free and unencumbered software released into the public domain.": [
        "unlicense"
    ],
    "This text is in the public domain.": ["public-domain"],
    "© 2020 Someone. All rights reserved.": ["all-rights-reserved"],
    "This is not licensed under the MIT License, and isn't released under the GPL.": [],
    "Er kam mit der Bahn. The Apache trail is available under snow. Published by MIT Press.": [],
}


def collect_license_matches(spark, rows, **options):
    df = with_conflicting_columns(
        create_documents_df(spark, rows), "licenses", "sentence_ids"
    )
    matches = licenses.scan_licenses(df, **options).collect()
    return [
        (row.doc_id, tuple(row.licenses), tuple(row.sentence_ids)) for row in matches
    ]


def test_detects_licenses_by_sentence_sequence(spark):
    matches = sorted(collect_license_matches(spark, enumerate(LICENSE_DECLARATIONS)))
    assert {
        text: list(row[1]) for text, row in zip(LICENSE_DECLARATIONS, matches)
    } == LICENSE_DECLARATIONS


def test_legal_terms_prefilter_does_not_change_results(spark):
    verbs = ["Use is subject to", "Use is governed by", "Provided by", "Released to"]
    names = "MPL EPL-2.0 EUPL CDDL GFDL BSL Artistic Artistic-2.0 MIT ISC zlib CC_BY CC-Zero"
    grants = map(" ".join, product(verbs, ["the", "the terms of"], names.split()))
    other_notices = ["© 2020 Someone", "(C) 2020 Someone", "This is copyleft."]
    rows = list(enumerate([*LICENSE_DECLARATIONS, *grants, *other_notices]))
    assert sorted(collect_license_matches(spark, rows)) == sorted(
        collect_license_matches(spark, rows, legal_terms=[""])
    )


def test_handles_edge_case_rows_and_unknown_sentences(spark):
    header = f"Copyright (c) 2020 Someone\nAll rights reserved. {MIT_GRANT} Ask for a licence. "
    long_text = f"{generate_text(1, 200_000)} Released under the ISC License."
    rows = [
        (1, None),
        (2, ""),
        (None, header + MIT_NOTICE),
        (3, long_text),
        (3, long_text),
    ]
    sentence_ids = (
        "copyright",
        "all-rights-reserved",
        "mit-grant",
        "unknown",
        "mit-notice",
    )
    expected = [(1, (), ()), (2, (), ()), (None, ("mit",), sentence_ids)]
    assert_same_rows(
        collect_license_matches(spark, rows),
        expected + [(3, ("isc",), ("grant:isc",))] * 2,
    )
    assert collect_license_matches(spark, []) == []


def test_supports_custom_sentences_and_rules(spark):
    options = {
        "sentences": {"keep": "retain this notice", "treat": "buy me a (?:tea|cake)"},
        "rules": [licenses.Rule("treatware", "keep treat")],
        "legal_terms": ["notice", "buy"],
    }
    rows = [
        (1, "Retain this notice. Buy me a cake!"),
        (2, "Buy me a tea. Retain this notice."),
    ]
    assert [
        row[1] for row in sorted(collect_license_matches(spark, rows, **options))
    ] == [("treatware",), ()]


def test_scan_uses_no_python_udfs_or_shuffle(spark, sample_data):
    df = spark.read.parquet(f"{sample_data}/documents.parquet")
    plan = get_executed_plan(licenses.scan_licenses(df))
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "Pandas", "Exchange")
    )
