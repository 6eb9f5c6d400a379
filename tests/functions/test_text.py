"""Tests for the text functions. All place names are fictional."""

import random
import string

from pyspark.sql.functions import lit

from lintel.functions.text import (
    is_blank,
    lower_case,
    concat_matching_names,
    title_case,
    replace_synonyms,
)
from tests.helpers import evaluate

WORD_BREAKS = set(string.whitespace + string.punctuation) - set("'`=")


def test_title_case_capitalizes_after_punctuation_but_not_apostrophes(spark):
    cases = {
        " saint-orvenne ": "Saint-Orvenne",
        "O'BELWYK (north)": "O'belwyk (North)",
        "L'Quor": "L'quor",
        "l.a./new_york": "L.A./New_York",
        "évo  mund": "Évo  Mund",
        "\tиск\xa0ГАСТ": "\tИск\xa0гаст",
        "x=y`z 3rd": "X=y`z 3rd",
        "  ": None,
        None: None,
    }
    assert evaluate(spark, title_case, cases) == cases


def test_title_case_matches_reference_implementation(spark):
    def reference_title_case(text):
        lowered = text.strip(" ").lower()
        return (
            "".join(
                c.upper() if prev in WORD_BREAKS else c
                for prev, c in zip(" " + lowered, lowered)
            )
            or None
        )

    rng = random.Random(1)
    alphabet = "aAbBéÉøØÿжЖ青1×÷ \t\n\xa0" * 3 + string.punctuation
    inputs = {"".join(rng.choices(alphabet, k=rng.randint(0, 7))) for _ in range(4000)}
    inputs |= {reference_title_case(text) or "" for text in inputs}
    assert evaluate(spark, title_case, inputs) == {
        text: reference_title_case(text) for text in inputs
    }


def test_only_ascii_spaces_are_trimmed(spark):
    cases = {
        " Good ": "good",
        "\tGood": "\tgood",
        "Needs  Work": "needs  work",
        "": None,
    }
    assert evaluate(spark, lower_case, cases) == cases
    blank_cases = {None: True, "": True, "   ": True, "\t": False, "\xa0": False}
    assert evaluate(spark, is_blank, blank_cases) == blank_cases


def test_replace_synonyms_requires_exact_match(spark):
    cases = {"apt": "apartment", "apt.": "apt.", None: None}
    assert (
        evaluate(
            spark, lambda text: replace_synonyms(text, {"apt": "apartment"}), cases
        )
        == cases
    )


def test_concat_matching_names_preserves_order(spark):
    def build_labels(n):
        return concat_matching_names(
            {"odd": n % 2 == 1, "large": n > 5, "never": lit(False)}
        )

    cases = {7: "odd,large", 6: "large", 2: None, None: None}
    assert evaluate(spark, build_labels, cases, "int") == cases
