"""Licence statements, found in small texts."""

from storepulse.llm.license_scan import find_licenses
from storepulse.llm.license_templates import all_templates

MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated\n"
    "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation\n"
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to\n"
    "permit persons to whom the Software is furnished to do so, subject to the following conditions:"
)


def test_statements_are_found_and_other_texts_left(spark):
    texts = [
        "Some words.\nLicensed under the Apache License, Version 2.0.", "LICENSED UNDER THE APACHE LICENSE VERSION 2.0",
        "Licensed under CC BY-NC 4.0.\nLicensed under CC BY-NC 4.0.", f"Title\n\n{MIT}\n\nMore text.", None, "", "license",
        "We talked about the license of the driver for a while.", "word " * 30000, "Released under the MIT License.",
    ]
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, license string")
    found = sorted((r.doc_id, r.license) for r in find_licenses(documents).collect())
    assert found == [(0, "Apache-2.0"), (1, "Apache-2.0"), (2, "CC-BY-NC-4.0"), (3, "MIT"), (9, "MIT")]
    assert find_licenses(documents.limit(0)).count() == 0


def test_relatives_are_told_apart_wherever_they_stand(spark):
    cases = [
        ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.", {"CC-BY-NC-4.0"}),
        ("This work is licensed under a Creative Commons Attribution 4.0 International License.", {"CC-BY-4.0"}),
        ("This work is licensed under the GNU Affero General Public License, version 3.", {"AGPL-3.0"}),
        ("Copyright 2020 Jane Doe. Licensed under the MIT License. See the LICENSE file for details.", {"MIT"}),
        ("word " * 1990 + "Licensed under the MIT License or, at your choice, released under the Apache License 2.0. " + "word " * 3000,
         {"MIT", "Apache-2.0"}),
        ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
         "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.", {"GPL-3.0"}),
        ("Released under the LGPL v2.1", {"LGPL-2.1"}), ("SPDX-License-Identifier: MIT-0", {"MIT-0"}),
        ("Distributed under the BSD 3-Clause License", {"BSD-3-Clause"}), ("license " * 5000, set()),
        ("Licensed under MIT.", {"MIT"}), ("License: MIT", {"MIT"}), ("This code is under the MIT license.", {"MIT"}), ("MIT licensed", {"MIT"}),
        ("Dual-licensed under MIT and Apache-2.0", {"MIT", "Apache-2.0"}), ("Licensed under the Apache 2 license", {"Apache-2.0"}),
        ("Licence: GPL-3.0-or-later", {"GPL-3.0"}), ("She studied at MIT, without a license. MIT is near.", set()),
    ]
    documents = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    found = {(r.doc_id, r.license) for r in find_licenses(documents).collect()}
    assert found == {(i, name) for i, (_, names) in enumerate(cases) for name in names}


def test_every_template_has_its_own_name(spark):
    templates = all_templates()
    documents = spark.createDataFrame([(i, f"Some words. {' '.join(words)}") for i, (_, words, _) in enumerate(templates)], "doc_id long, text string")
    found = {(r.doc_id, r.license) for r in find_licenses(documents).collect()}
    assert found == {(i, name) for i, (name, _, _) in enumerate(templates)}
