"""Ordinary long strings are no secrets, random keys are, and the usual forms equal plain patterns."""

import base64
import os
import random
import re
import uuid

import pytest

from bizlens.llm import secrets


@pytest.fixture(scope="module")
def encoding():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), encoding="ascii") as file:
        return secrets.tokenizer(file.read())


def ordinary_strings():
    rng = random.Random(8)
    day = lambda: f"{rng.randint(1999, 2025)}/{rng.randint(1, 12):02}/{rng.randint(1, 28):02}"
    for i in range(12):
        yield f"/users/{uuid.UUID(int=rng.getrandbits(128))}/edit"
        yield f"https://a.org/{day()}/{i + 3}-new-cars-for-2021"
        yield f"/img/{day()}/IMG_{day().replace('/', '')}_{rng.randint(100000, 999999)}"
        yield f"ISBN-978-0-{rng.randint(100, 999)}-{rng.randint(10000, 99999)}-{i % 10}-PBK"
        yield f"reports/quarterly_sales_overview_{2000 + i}_final_v{i}"
        yield f"/static/css/main-theme-dark-{day()}/bootstrap-grid-{i}x"
    yield "https://www.example.com/category/home-and-garden/products-for-summer-2020"


def test_ordinary_strings_are_no_secrets(encoding):
    strings = list(ordinary_strings())
    assert len(strings) > 50 and [s for s in strings if any(k == "random" for k, *_ in secrets.find_spans(s, encoding))] == []


def test_random_keys_are_found(encoding):
    # Keys made up for the test.
    rng = random.Random(9)
    keys = ["".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=rng.choice([20, 32, 40]))) for _ in range(700)]
    keys += [base64.b64encode(rng.randbytes(30)).decode() for _ in range(700)] + [base64.urlsafe_b64encode(rng.randbytes(24)).decode() for _ in range(700)]
    found = sum(any(k == "random" and start <= 4 and stop >= 4 + len(key) for k, start, stop in secrets.find_spans(f"see {key} here", encoding)) for key in keys)
    assert found >= 0.99 * len(keys)


def test_usual_forms_equal_plain_patterns(encoding):
    # Assignments, keys and digests made up for the test, cut and joined at random.
    rng = random.Random(10)
    parts = ["password", "PassWd", "api_key", "apikey", "SECRET", "token", "=", ":", " ", " = ", "'", '"', "AKIA", "ABCDEFGH12345678", "Z9", "abc", "é",
             "0123456789abcdef", "deadbeef", ".", "\n", "x/y+z", "hunter2", "ſecret"]
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        want = [("assign", *m.span()) for m in re.finditer(
            r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])"""
            r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[2]) >= 6]
        want += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        want += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert sorted(f for f in secrets.find_spans(text, encoding) if f[0] != "random") == sorted(want)
