"""Market basket analysis: product co-occurrence counts and the best cross-sell offer per customer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.operators.joins import join_lookup_table, union_by_name
from patronage.operators.pairs import count_cooccurrences
from patronage.operators.ranking import with_rank
from patronage.scratch import materialize

# Initial search depth and its growth factor. A product's top few partners yield an offer for most customers.
FIRST_OFFERS, WIDENING = 2, 16

OFFER_COLUMNS = ("bought_code", "offer_code", "baskets", "confidence")


def bundles(items: DataFrame) -> DataFrame:
    """Return co-purchased ``partners`` (best first), shared basket ``counts`` and basket ``total`` per product.

    Each row of ``items`` has a customer, an invoice and a product ``number``. Basket size is bounded by the
    catalogue size, and pairs are aggregated map-side, so only their counts are shuffled.
    """
    baskets = items.filter(F.col("invoice_no").isNotNull()).groupBy(
        "customer_id", "invoice_no"
    )
    return count_cooccurrences(
        baskets.agg(F.sort_array(F.collect_set("number")).alias("numbers"))
    )


def select_best_offers(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Select each customer's highest-confidence association rule from a purchased product to an unpurchased one.

    Ties are broken by higher basket count, then lower offer code, then lower bought code.
    """
    product_lines = lines.select("customer_id", "invoice_no", "stock_code").dropna(
        subset="stock_code"
    )
    # Products are numbered in stock code order, so the numbers break ties the same way as the codes.
    catalogue = with_rank(
        materialize(product_lines.select("stock_code").distinct()), ["stock_code"]
    )
    catalogue = catalogue.select(
        "stock_code", F.col("rank").cast("int").alias("number")
    )
    items = join_lookup_table(product_lines, catalogue, ["stock_code"])
    cooccurrences = materialize(bundles(items))
    purchases = (
        items.select("customer_id", "number")
        .join(customers, "customer_id", "left_semi")
        .distinct()
    )

    initial_offers = materialize(_select_initial_offers(purchases, cooccurrences))
    unresolved = initial_offers.filter(F.size("open") > 0)
    pending, owned = (
        unresolved.select("customer_id", F.explode(name).alias("number"))
        for name in ("open", "owned")
    )
    offer_dfs = [initial_offers.select("customer_id", "offer")]
    depth = FIRST_OFFERS
    while not pending.isEmpty():
        offers = _collect_product_offers(
            cooccurrences.join(pending.select("number").distinct(), "number"),
            depth,
            depth * WIDENING,
        )
        offer_dfs.append(materialize(_first_unowned(pending, offers, owned)))
        pending = offer_dfs[-1].filter(F.col("offer").isNull()).drop("offer")
        depth = depth * WIDENING

    best_offers = (
        union_by_name(offer_dfs)
        .filter(F.col("offer").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("offer").alias("offer"))
    )
    result = best_offers.select("customer_id", "offer.*")
    for join_key, code_column in (("bought", "bought_code"), ("partner", "offer_code")):
        result = join_lookup_table(
            result, catalogue.toDF(code_column, join_key), [join_key]
        )
    result = result.withColumns(
        {"baskets": -F.col("minus_baskets"), "confidence": -F.col("minus_confidence")}
    )
    return (
        customers.select("customer_id")
        .join(result, "customer_id", "left")
        .select("customer_id", *OFFER_COLUMNS)
    )


def _collect_product_offers(
    cooccurrences: DataFrame, offset: int, depth: int
) -> DataFrame:
    """Return each product's ``offers`` ranked ``offset + 1`` to ``depth``, as structs that sort best first."""
    partners, counts = (
        F.slice(name, offset + 1, depth - offset) for name in ("partners", "counts")
    )
    offers = F.zip_with(
        partners,
        counts,
        lambda partner, basket_count: F.struct(
            (-basket_count / F.col("total")).alias("minus_confidence"),
            (-basket_count).alias("minus_baskets"),
            partner.alias("partner"),
            F.col("number").alias("bought"),
            (partner == F.get("partners", depth - 1)).alias("is_deepest"),
        ),
    )
    return cooccurrences.filter(F.size("partners") > offset).select(
        "number", offers.alias("offers")
    )


def _select_initial_offers(purchases: DataFrame, cooccurrences: DataFrame) -> DataFrame:
    """Select each customer's best ``offer`` among the top partners of their products, or null if there is none.

    A product stays ``open`` for a deeper search only if all its top partners rank above that offer, as no other
    product can yield a better one. Customers with open products also get their purchased products in ``owned``.
    """
    by_customer = join_lookup_table(
        purchases, _collect_product_offers(cooccurrences, 0, FIRST_OFFERS), ["number"]
    ).groupBy("customer_id")
    candidates = by_customer.agg(
        F.collect_list("number").alias("owned"),
        F.sort_array(F.flatten(F.collect_list("offers"))).alias("offers"),
    )
    first_unowned = F.get(F.array_except("offers.partner", "owned"), 0)
    num_skipped = F.coalesce(
        F.array_position("offers.partner", first_unowned).cast("int") - 1,
        F.size("offers"),
    )
    open_products = F.filter(
        F.slice("offers", 1, F.col("passed")), lambda offer: offer["is_deepest"]
    )["bought"]
    selected = candidates.withColumn("passed", num_skipped).withColumns(
        {"offer": F.get("offers", "passed"), "open": open_products}
    )
    return selected.select(
        "customer_id",
        "offer",
        "open",
        F.when(F.size("open") > 0, F.col("owned")).alias("owned"),
    )


def _first_unowned(
    pending: DataFrame, offers: DataFrame, owned: DataFrame
) -> DataFrame:
    """Return the best offer of an unowned product, or null, for each pending customer and product with offers."""
    candidates = join_lookup_table(pending, offers, ["number"]).select(
        "customer_id", "number", F.explode("offers").alias("offer")
    )
    owned_flags = owned.toDF("customer_id", "partner").withColumn("owned", F.lit(True))
    flagged = candidates.withColumn("partner", F.col("offer.partner")).join(
        owned_flags, ["customer_id", "partner"], "left"
    )
    unowned_offer = F.when(F.col("owned").isNull(), F.col("offer"))
    return flagged.groupBy("customer_id", "number").agg(
        F.min(unowned_offer).alias("offer")
    )
