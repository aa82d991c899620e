from unittest.mock import patch

from patronage.operators.bundles import select_best_offers
from tests.shop import write_input_tables, make_input_df, make_line
from tests.support import rows


def make_basket_lines_df(spark, *baskets: tuple):
    return make_input_df(
        spark,
        [
            make_line(customer_id, invoice=invoice_no, stock_code=code)
            for customer_id, invoice_no, codes in baskets
            for code in codes
        ],
    )


def test_best_offer_is_highest_confidence_unowned_product(spark):
    invoiced_baskets = [
        ("x", "1", "AAB"),
        ("x", "2", "AC"),
        ("y", "1", "BD"),
        ("z", "1", "A"),
    ]
    lines_df = make_basket_lines_df(
        spark, *invoiced_baskets, ("w", None, "ABCD"), ("v", None, "AB")
    )
    assert rows(
        select_best_offers(lines_df, lines_df.select("customer_id").distinct())
    ) == [
        ("v", "B", "D", 1, 1 / 2),
        ("w", None, None, None, None),
        ("x", "B", "D", 1, 1 / 2),
        ("y", "B", "A", 1, 1 / 2),
        ("z", "A", "B", 1, 1 / 3),
    ]


def test_search_reaches_last_candidate_when_customer_owns_all_others(spark):
    codes = [f"{index:03}" for index in range(100)]
    lines_df = make_basket_lines_df(
        spark, ("all", "1", codes), ("most", "1", codes[:-1])
    )
    assert rows(
        select_best_offers(lines_df, lines_df.filter("customer_id = 'most'").limit(1))
    ) == [("most", "000", "099", 1, 0.5)]


def test_search_stops_early_when_remaining_candidates_cannot_improve_offer(spark):
    lines_df = make_basket_lines_df(
        spark,
        ("x", "1", "AB"),
        ("x", "2", "PQRS"),
        ("x", "3", "P"),
        ("x", "4", "Q"),
        ("x", "5", "R"),
    )
    lines_df = lines_df.union(make_basket_lines_df(spark, ("y", None, "APQR")))
    with patch(
        "patronage.operators.bundles._first_unowned",
        side_effect=AssertionError("searched on"),
    ):
        assert rows(
            select_best_offers(lines_df, lines_df.filter("customer_id = 'y'").limit(1))
        ) == [("y", "A", "B", 1, 1.0)]
