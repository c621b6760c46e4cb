import time

from ridescope.llm import licenses
from ridescope.llm.license_texts import FULL_TEXTS, HEADERS, NAMES, templates


def found(text, least=0.8):
    return [(m["license"], round(m["similarity"], 2)) for m in licenses.Templates(templates(), least).find(text)]


def test_notices_and_full_texts_anywhere_in_a_text():
    filler = "some words that stand before and after it "
    assert found(f"{filler}\nReleased under the MIT License.\n{filler}") == [("MIT", 1.0)]
    assert found("licensed*** under&&& CC%%% BY-NC### 4.0.") == [("CC-BY-NC-4.0", 1.0)]
    assert found("This work is licensed under the GNU General Public License, version 3.") == [("GPL-3.0", 1.0)]
    for name, text in FULL_TEXTS.items():
        wrapped = text.replace(" ", "\n * ", 40).lower()
        assert found(filler + wrapped + filler) == [(name, 1.0)]
        changed = text.split()
        changed[20:22] = ["other", "words"]
        assert found(filler + " ".join(changed))[0][0] == name
    assert found("We have a license to drive and share alike. " * 20) == [] and found("") == []


def test_every_licence_has_its_own_header_and_text():
    assert FULL_TEXTS.keys() == NAMES.keys() == HEADERS.keys() | {"MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause"}
    for name, text in HEADERS.items():
        assert found(f"some words before {text} and after") == [(name, 1.0)]
    lesser = ("This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
              "License as published by the Free Software Foundation; either version 2.1 of the License, or any later version.")
    assert [name for name, _ in found(lesser)] == ["LGPL-2.1"]


def test_short_forms_versions_and_negations():
    for text, names in {
            "Licensed under the GNU General Public License v3.0": ["GPL-3.0"], "licensed under GNU GPLv2.": ["GPL-2.0"],
            "SPDX-License-Identifier: MIT": ["MIT"], "// SPDX-License-Identifier: LGPL-2.1-or-later": ["LGPL-2.1"],
            "Licensed under the Apache License 2.0": ["Apache-2.0"],
            "This page is licensed under a Creative Commons Attribution 4.0 International License.": ["CC-BY-4.0"],
            "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": ["CC-BY-SA-4.0"],
            "It is not released under the MIT License": [], "It isn't licensed under the MIT License": [],
            "no longer licensed under the ISC License, but released under the MIT License": ["MIT"]}.items():
        assert [name for name, _ in found(text)] == names, text


def test_a_licence_repeated_in_a_long_text_is_found_quickly():
    known, text = licenses.Templates(templates(), 0.8), " and so on ".join([FULL_TEXTS["GPL-3.0"]] * 11)
    began = time.process_time()
    assert [m["license"] for m in known.find(text)] == ["GPL-3.0"] * 11 and len(text) > 300_000
    assert time.process_time() - began < 2


def test_two_licences_in_one_text():
    text = "Released under the MIT License. " + "x y z " * 10 + "Licensed under the Apache License, Version 2.0"
    assert found(text) == [("MIT", 1.0), ("Apache-2.0", 1.0)]


def test_similarity_equals_a_search_of_all_passages():
    template = "a b c d e f"
    text = "x a b c x d e f a b q c d e f y"
    pairs, want = licenses.bigrams(text), licenses.bigrams(template)
    best = max(2 * sum(min(pairs[i:j].count(p), want.count(p)) for p in set(want)) / (j - i + len(want))
               for i in range(len(pairs)) for j in range(i + 1, len(pairs) + 1))
    assert max(m["similarity"] for m in licenses.Templates([("t", template)], 0.6).find(text)) == best


def test_every_row_gets_an_answer(odd_documents, no_documents):
    got = licenses.scan_licenses(odd_documents)
    assert got.count() == odd_documents.count() and got.where("size(licenses) > 0 or licenses is null").isEmpty()
    assert licenses.scan_licenses(no_documents).isEmpty()
