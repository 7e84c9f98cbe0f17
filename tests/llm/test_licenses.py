"""Licence files and source headers as they stand in real repositories, with other holders,
line breaks and comment marks than the templates have.  Names of holders are made up."""

from __future__ import annotations

from riskwise.llm import licenses

GPL_HEADER = """\
/*
 * frobnicate - turns things over
 * Copyright (C) 2019  Ada Example
 *
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.
 *
 * This program is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.
 */
#include <stdio.h>
int main(void) { return 0; }
"""
GPL_FILE = """\
                    GNU GENERAL PUBLIC LICENSE
                       Version 3, 29 June 2007

 Copyright (C) 2007 Free Software Foundation, Inc. <https://fsf.org/>
 Everyone is permitted to copy and distribute verbatim copies
 of this license document, but changing it is not allowed.

                            Preamble

  The GNU General Public License is a free, copyleft license for
software and other kinds of works.
"""
APACHE_FILE = """\
                                 Apache License
                           Version 2.0, January 2004
                        http://www.apache.org/licenses/

   TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION

   1. Definitions.

      "License" shall mean the terms and conditions for use, reproduction,
      and distribution as defined by Sections 1 through 9 of this document.
"""
APACHE_HEADER = """\
# Copyright 2021 Example Works
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     https://www.apache.org/licenses/LICENSE-2.0
import sys
"""
BSD_TERMS = """\
Copyright (c) 2015, The Example Institute
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

* Redistributions of source code must retain the above copyright notice, this
  list of conditions and the following disclaimer.

* Redistributions in binary form must reproduce the above copyright notice,
  this list of conditions and the following disclaimer in the documentation
  and/or other materials provided with the distribution.
"""
BSD_NAMES = """
* Neither the name of the Institute nor the names of its staff may be used to
  endorse or promote products derived from this software without specific
  prior written permission.
"""
BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE INSTITUTE "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT
SHALL THE INSTITUTE BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
EXEMPLARY, OR CONSEQUENTIAL DAMAGES HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
MIT_FILE = """\
Copyright (c) 2020 Ada Example. All rights reserved.

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files, to deal in the Software
without restriction, including without limitation the rights to use, copy,
modify, merge, publish, distribute, sublicense, and/or sell copies of it.
"""


def commented(text: str, mark: str) -> str:
    return "".join(f"{mark} {line}\n" for line in text.split("\n"))


def test_real_licence_files_and_headers(spark):
    expected = {
        "gpl/COPYING": ("GPL-3.0", GPL_FILE), "gpl.c": ("GPL-3.0", GPL_HEADER),
        "apache/LICENSE": ("Apache-2.0", APACHE_FILE), "apache.py": ("Apache-2.0", APACHE_HEADER),
        "gpl2.c": ("GPL-2.0", GPL_HEADER.replace("version 3", "version 2")),
        "bsd/LICENSE.txt": ("BSD-3-Clause", BSD_TERMS + BSD_NAMES + BSD_DISCLAIMER),
        "bsd2/LICENSE": ("BSD-2-Clause", BSD_TERMS + BSD_DISCLAIMER),
        "bsd.js": ("BSD-3-Clause", commented(BSD_TERMS + BSD_NAMES + BSD_DISCLAIMER, "//") + "let x = 1"),
        "mit/LICENSE": ("MIT", MIT_FILE), "mit.sh": ("MIT", commented(MIT_FILE, "#") + "ls"),
        "closed.c": ("Proprietary", "// Copyright 2020. All rights reserved.\nint x;"),
        "prose.txt": (None, "You need a license to drive.\n\nThe copyright holder went to court in 2007."),
        "long.txt": (None, "The license says much. " + " ".join(f"word{i}" for i in range(200_000))),
    }
    files = spark.createDataFrame([(path, text) for path, (_, text) in expected.items()], "path string, text string")
    found = {r.path: r.license for r in licenses.scan_licenses(files).collect()}
    assert found == {path: name for path, (name, _) in expected.items()}


def test_similarity_is_the_cosine_of_weighted_terms(spark):
    templates = [("A", "red green license"), ("B", "red blue license")]
    found = spark.createDataFrame([(["green", "license", "red"],), (["license", "other", "red"],)], "terms array<string>")
    got = {tuple(r.terms): (r.license, r.similarity) for r in licenses.match_templates(found, 0.1, templates).collect()}
    common, rare, unknown = 1.0, 1.405465108, 2.098612289    # 1 + ln(3 / (1 + templates with the term))
    near = 2 * common / ((2 * common + unknown ** 2) * (2 * common + rare ** 2)) ** 0.5
    assert got[("green", "license", "red")] == ("A", 1.0)
    assert got[("license", "other", "red")][0] == "A" and abs(got[("license", "other", "red")][1] - near) < 1e-6
