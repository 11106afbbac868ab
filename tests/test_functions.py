import math

import pytest
from pyspark.errors import SparkRuntimeException

from eventpulse.functions.money import format_money, order_cents
from eventpulse.functions.text import (
    normalize_lower,
    page_of,
    extract_query_parameter,
    path_of,
    extract_product_id,
    normalize_upper,
)


def evaluate(spark, column, schema, inputs):
    inputs = [value if isinstance(value, tuple) else (value,) for value in inputs]
    return [
        value
        for (value,) in spark.createDataFrame(inputs, schema).select(column).collect()
    ]


def test_order_cents(spark):
    cases = {
        (3, 19.99): 5997,
        (1, 0.125): 13,
        (2, -0.125): -26,
        (-2, 1.0): -200,
        (2_000_000_000, 500.0): 10**14,
        (None, 1.0): 0,
        (1, None): 0,
        (1, math.nan): 0,
        (1, -math.inf): 0,
        (0, 1e300): 0,
    }
    actual = evaluate(spark, order_cents(), "quantity INT, price DOUBLE", cases)
    assert actual == list(cases.values())


@pytest.mark.parametrize("amount", [(5, 1e300), (2_000_000_000, 1e12)])
def test_order_cents_raises_on_64_bit_overflow(spark, amount):
    with pytest.raises(SparkRuntimeException, match="beyond 64 bits"):
        evaluate(spark, order_cents(), "quantity INT, price DOUBLE", [amount])


def test_format_money(spark):
    cases = {
        1234.5: "$1,234.50",
        -0.75: "$-0.75",
        0.0: "$0.00",
        999999.999: "$1,000,000.00",
    }
    cases |= dict.fromkeys([None, math.nan, math.inf])
    assert evaluate(spark, format_money("amount"), "amount DOUBLE", cases) == list(
        cases.values()
    )


def test_extract_page_and_path(spark):
    urls = ["/page/cart/?a#b", "/page/help2#a?b", "/page/Home", " /page/home", None]
    pages = evaluate(spark, page_of("url"), "url STRING", urls)
    assert pages == ["cart", "help", "other", "other", "other"]
    paths = evaluate(spark, path_of("url"), "url STRING", urls)
    assert paths == ["/page/cart/", "/page/help2", "/page/Home", " /page/home", None]


def test_extract_product_id(spark):
    cases = {
        "/page/product/pen/?a#b": "pen",
        "/page/product/": None,
        "/page/cart/pen": None,
    }
    assert evaluate(spark, extract_product_id("url"), "url STRING", cases) == list(
        cases.values()
    )


def test_extract_query_parameter(spark):
    cases = {
        "/?q=red pen#top": "red pen",
        "/?faq=1&q=茶&q=second": "茶",
        "/?q=&a=1": None,
        "/#top?q=pen": None,
        "/&q=pen": None,
        None: None,
    }
    assert evaluate(
        spark, extract_query_parameter("url", "q"), "url STRING", cases
    ) == list(cases.values())


def test_normalize_changes_only_ascii_case_and_trims_only_spaces(spark):
    texts = [" Äb C\t", "Straße", "  ", None]
    lowercased = evaluate(spark, normalize_lower("text", "?"), "text STRING", texts)
    assert lowercased == ["Äb c\t", "straße", "?", "?"]
    uppercased = evaluate(spark, normalize_upper("text", "?"), "text STRING", texts)
    assert uppercased == ["ÄB C\t", "STRAßE", "?", "?"]
