"""Secrets and licence notices by kind. All keys are random, and texts are made up for the tests or are usual notices."""

import re
import string

import numpy as np
import pytest

from searchlens.llm import license_scan, secret_scan

LETTERS = string.ascii_letters + string.digits
PLACES = ("{}", "see {}.", "postgres://user:{}@host/db", "https://hooks.site.example/services/T0/{}", "https://site.example/x?key={}&b=1", "/{}")


def base_spans(text):
    """What the three patterns find, each from left to right."""
    assign = r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [(m.start(), 0, m.end()) for m in re.finditer(assign, text, re.IGNORECASE | re.ASCII) if len(m[1]) >= 12]
    spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return [(("assign", "access", "hex")[kind], start, end) for start, kind, end in sorted(spans)]


def test_patterns_find_all_their_spans():
    random = np.random.default_rng(6)
    parts = ["token", "API_KEY", "apikey", "secret", "Password", '"', "'", " ", ":", "=", "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "dead", "x", "é", "\n", "longer-value_12"]
    for _ in range(3_000):
        text = "".join(random.choice(parts, random.integers(1, 14)))
        assert [s for s in secret_scan.find_secrets(text) if s[0] != "entropy"] == base_spans(text)


@pytest.mark.parametrize("alphabet", [LETTERS, string.ascii_lowercase + string.digits, string.ascii_uppercase + "234567"], ids=["mixed", "lower", "base32"])
@pytest.mark.parametrize("place", PLACES)
def test_random_keys_are_found(alphabet, place):
    random = np.random.default_rng(7)
    keys = ["".join(random.choice(list(alphabet), 32)) for _ in range(200)]
    assert np.mean([secret_scan.mask_secrets(place.format(k)) != place.format(k) for k in keys]) >= 0.95


def test_allowed_strings_stay():
    key = "Zx9Qw3Er7Ty1Ui5Op0As8Df2Gh6Jk4Lm"
    for text in ("123e4567-e89b-12d3-a456-426614174000", "https://site.example/2024/Some-Long-Title-Of-An-Article-About-7-Things.html",
                 f"data:image/png;base64,{key}{key}", "abcdefghijklmnopqrstuvwxyz0123456789"):
        assert secret_scan.mask_secrets(text) == text
    assert key not in secret_scan.mask_secrets(f"123e4567-e89b-12d3-a456-426614174000/{key}")


NOTICES = {
    "CC BY 4.0": [(0, "cc-by")],
    "found under a stone\nCC BY 4.0\nand more": [(1, "cc-by")],
    "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\n"
    "the Free Software Foundation, either version 3 of the License.": [(0, "gpl")],
    "Intro.\n\nRedistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions\nare met:": [(2, "bsd")],
    "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.": [(0, "mpl")],
    "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": [(0, "cc-by-sa")],
    "Our code is licensed under the GNU Lesser General Public License, version 2.1.": [(0, "lgpl")],
    "Our code is licensed under the GNU Affero General Public License, version 3.": [(0, "agpl")],
    "Licensed under the Microsoft Public License.": [(0, "unknown")],
    "Distributed under the Do What You Want Public License, version 2.": [(0, "unknown")],
    "The restaurant renewed its liquor license in June.": [],
    "Released under the MIT License\nLicensed under the Apache License, Version 2.0": [(0, "mit"), (1, "apache")],
}


@pytest.fixture(scope="module")
def finder():
    random = np.random.default_rng(8)
    words = "the of a house river under by version 2 0 free work this is it you can terms public found stone".split()
    return license_scan.NoticeFinder(license_scan.train_model([" ".join(random.choice(words, 12)) for _ in range(800)]))


@pytest.mark.parametrize("text,found", NOTICES.items(), ids=range(len(NOTICES)))
def test_notices_get_their_family(finder, text, found):
    assert [(n["paragraph"], n["family"]) for n in finder.notices(text)] == found


def test_first_look_passes_over_no_notice(finder):
    """Whatever the word-by-word classifier calls a notice is classified when it stands in a text."""
    for text in [t for texts in license_scan.TEMPLATES.values() for t in texts]:
        assert finder.model.classify(license_scan.WORD.findall(text.lower())) is not None
        assert finder.notices(f"Before.\n\n{text}\n\nAfter.")
