"""Property tests: column functions against plain-Python statements of their rules, and key stability."""

from __future__ import annotations

import re
from decimal import Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starmart.functions import parse_decimal_comma, split_code_label
from starmart.plans.dimensions import dim_funding_source, dim_product, joined_text
from tests import lake

_AMOUNT = re.compile(r"[+-]?[0-9]+(\.[0-9]{1,2})?")


def read_amount(text: str | None) -> Decimal | None:
    """The amount reading rule, stated in plain Python."""
    if text is None:
        return None
    norm = text.replace(".", "").replace(",", ".") if "," in text else text
    if not _AMOUNT.fullmatch(norm):
        return None
    try:
        value = Decimal(norm).quantize(Decimal("0.01"))
    except InvalidOperation:
        return None
    return value if abs(value) < Decimal(10) ** 18 else None


def split_text(text: str | None) -> tuple[str | None, str | None]:
    if text is None:
        return None, None
    code, sep, label = text.partition(" - ")
    return (code, label) if sep else (text, None)


amount_texts = st.one_of(
    st.none(),
    st.text(alphabet="0123456789,.-+ O\n", max_size=12),
    st.from_regex(r"-?[0-9]{1,3}(\.[0-9]{3}){0,3},[0-9]{1,2}", fullmatch=True),
    st.from_regex(r"[0-9]{1,20}", fullmatch=True),
)
code_texts = st.one_of(st.none(), st.text(alphabet="0123 -ãçAb\n", max_size=10))


@settings(max_examples=8, deadline=None)
@given(st.lists(amount_texts, min_size=1, max_size=60))
def test_amount_parsing_follows_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_decimal_comma("t")).collect()]
    assert got == [read_amount(t) for t in texts]


@settings(max_examples=8, deadline=None)
@given(st.lists(code_texts, min_size=1, max_size=60))
def test_split_follows_the_rule_and_joins_back(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    code, label = split_code_label("t")
    rows = df.select(code.alias("c"), label.alias("l"), joined_text(code, label).alias("back")).collect()
    assert [(r["c"], r["l"]) for r in rows] == [split_text(t) for t in texts]
    assert [r["back"] for r in rows] == texts


def test_digit_codes_exclude_line_breaks(spark):
    from starmart.functions import pad_code

    df = spark.createDataFrame([("101\n",), ("101",)], "c string")
    assert [r[0] for r in df.select(pad_code("c", 4)).collect()] == ["101\n", "0101"]
    amounts = spark.createDataFrame([("12,5\n",), ("12,5",)], "t string")
    assert [r[0] for r in amounts.select(parse_decimal_comma("t")).collect()] == [None, Decimal("12.50")]


def test_keys_survive_repartitioning_and_order(spark):
    products = lake.frames(spark)["products_sh"]
    one = {r["heading_code"]: r["product_key"] for r in dim_product(products).collect()}
    shuffled = products.repartition(7).orderBy(F.desc("co_sh6"))
    other = {r["heading_code"]: r["product_key"] for r in dim_product(shuffled).collect()}
    assert one == other
    lines = lake.frames(spark)["revenue_lines"]
    keys = {tuple(r[1:]): r[0] for r in dim_funding_source(lines).collect()}
    grown = lines.union(lines).repartition(5)
    assert {tuple(r[1:]): r[0] for r in dim_funding_source(grown).collect()} == keys
