"""Scans of very long texts: results equal those of plain patterns, and time grows with the length only."""

import os
import random
import re
import time

import numpy as np
import pytest

from dronewatch.llm import crf, main_text, private_data, secrets, spans

RANKS = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")


def test_fixed_forms_equal_plain_patterns():
    rng = random.Random(2)
    for _ in range(20_000):
        text = "".join(rng.choices("a1.@-2. +", k=rng.randrange(25)))
        want = [("email", *m.span()) for m in EMAIL.finditer(text)]
        want += [("ip", *m.span()) for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
        assert [s for s in private_data.fixed_forms(text) if s[0] in ("email", "ip")] == want, text


def test_spans_outside_others():
    rng = random.Random(3)
    for _ in range(5000):
        found, others = ([(kind, a, a + rng.randrange(1, 6)) for a in rng.choices(range(30), k=rng.randrange(5))] for kind in "ab")
        assert spans.outside(found, others) == [s for s in found if all(s[2] <= a or b <= s[1] for _, a, b in others)]


# Made-up texts of a million characters and more; the secrets are random.
@pytest.mark.parametrize("text", [
    "1" * 1_000_000, "a" * 1_000_000 + " @", "a@" * 500_000, "1." * 500_000, "+1(" * 300_000, "token=" * 200_000,
    " ".join(f"{random.Random(i).getrandbits(128):032x} kJ8sPq2LmZ91xYtB7wQe{i}" for i in range(50_000))])
def test_long_texts_are_scanned_in_seconds(text):
    start = time.process_time()
    private_data.fixed_forms(text)
    secrets.secrets_of(text, RANKS)
    assert time.process_time() - start < 20


@pytest.mark.parametrize("page", ["<a " * 100_000, "<a " * 50_000 + '">', '<a href="x>' * 50_000, "<p class=ad>" * 20_000])
def test_pages_of_broken_tags_are_read_in_seconds(page):
    start = time.process_time()
    main_text.main_text("<p>First words</p>" + page)
    assert time.process_time() - start < 20


def test_a_long_line_is_labelled_like_a_short_one(spark, monkeypatch):
    model = private_data.train(private_data.labelled_lines(spark))
    # A made-up line with phone numbers and an address in many places.
    words = ("call 555-0123 or write to anna at example dot com before noon " * 400).split()
    monkeypatch.setattr(crf, "PIECE", 10**9)
    whole = model.label([words, words[:7], []])
    monkeypatch.setattr(crf, "PIECE", 100)
    monkeypatch.setattr(crf, "PLACES", 1000)
    for a, b in zip(whole, model.label([words, words[:7], []])):
        assert np.array_equal(a, b)
    assert whole[0].any()


@pytest.mark.parametrize("page, want", [
    ('<div style="overflow:hidden"><p>Text</div>', "Text"), ('<div data-id="share"><p>Text</div>', "Text"),
    ('<main><header><h1>Headline</h1></header><p>Text</main>', "Headline\n\nText"),
    ('<div class="post"><div class="post-header">Headline</div><p>Text</div>', "Headline\n\nText"),
    ('<p>Text<section id="side-effects">More</section>', "Text\n\nMore"), ('<p>Text<div id="side-bar">Menu</div>', "Text"),
    ('<p>Text<div hidden>More</div>', "Text"), ("<p>Text<div class=side>Menu</div>", "Text"), ("<p>Text <b", "Text")])
def test_what_names_mean(page, want):
    assert main_text.main_text(page) == want
