"""Market basket analysis. A basket is the set of products that one user bought on one day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup, salted_join
from tillhouse.operators.scratch import materialize

# Account ids that do not identify an individual buyer.
SHARED_ACCOUNTS = ("GUEST-CHECKOUT", "")

_BASKET_KEY = ["user_id", "purchase_date"]
_PAIR_KEY = ["product_id", "other_product_id"]


def top_copurchased_products(
    transactions: DataFrame, top: int = 10, paired_up_to: int = 100
) -> DataFrame:
    """Return each product's ``top`` co-purchased products, with confidence and lift. Ties go to the rarer product.

    Only baskets of up to ``paired_up_to`` products are exploded into pairs. Larger baskets are still fully counted:
    they add to the counts of those pairs, and generate the few candidates that could rank on large baskets alone.
    """
    purchases = transactions.filter(
        F.col("purchase_date").isNotNull() & ~F.col("user_id").isin(*SHARED_ACCOUNTS)
    )
    items = materialize(purchases.select(*_BASKET_KEY, "product_id").distinct())
    basket_sizes = materialize(items.groupBy(_BASKET_KEY).count())
    large_baskets = basket_sizes.filter(F.col("count") > paired_up_to).select(
        *_BASKET_KEY, F.concat_ws("@", *_BASKET_KEY).alias("basket")
    )
    items = lookup(items, large_baskets, _BASKET_KEY)
    is_large = F.col("basket").isNotNull()
    large_basket_items = materialize(
        items.filter(is_large).select("product_id", "basket")
    )
    class_hashes = [
        F.bit_xor(F.when(is_large, F.xxhash64(F.lit(seed), "basket")))
        for seed in range(2)
    ]
    products = materialize(
        items.groupBy("product_id").agg(
            F.count("*").alias("product_baskets"),
            F.concat_ws(":", *class_hashes).alias("class"),
        )
    )

    small_baskets = (
        items.filter(~is_large)
        .groupBy(_BASKET_KEY)
        .agg(F.collect_list("product_id").alias("products"))
    )
    small_basket_pairs = small_baskets.select(
        *[F.explode("products").alias(name) for name in _PAIR_KEY],
        F.lit(1).alias("in_small")
    )
    pairs = materialize(
        small_basket_pairs.unionByName(
            _large_basket_candidates(products, large_basket_items, top + 1),
            allowMissingColumns=True,
        )
        .filter(F.col("product_id") != F.col("other_product_id"))
        .groupBy(_PAIR_KEY)
        .agg(F.count("in_small").alias("in_small"))
    )
    other_products = products.toDF("other_product_id", "other_baskets", "other_class")
    enriched_pairs = lookup(
        lookup(pairs, products, ["product_id"]), other_products, ["other_product_id"]
    )
    pair_counts = lookup(
        enriched_pairs,
        _count_shared_large_baskets(enriched_pairs, large_basket_items),
        _PAIR_KEY,
    ).withColumn("pair_baskets", F.col("in_small") + F.zeroifnull("count"))
    confidence = F.col("pair_baskets") / F.col("product_baskets")
    return _top_n_partners(pair_counts, "product_id", top).select(
        "product_id",
        "partner_rank",
        "other_product_id",
        "pair_baskets",
        "product_baskets",
        "other_baskets",
        confidence.alias("confidence"),
        (confidence * basket_sizes.count() / F.col("other_baskets")).alias("lift"),
    )


def _large_basket_candidates(
    products: DataFrame, large_basket_items: DataFrame, n: int
) -> DataFrame:
    """Return each product's top ``n`` partners based on large baskets only. May include self-pairs.

    Products in the same set of large baskets form an equivalence class. They share the same partners, and rank by
    rarity as partners themselves, so it is enough to pair each class with the rarest members of each class.
    """
    members = products.filter(F.col("class") != "")
    candidates = members.toDF("other_product_id", "other_baskets", "class").withColumn(
        "pair_baskets", F.lit(0)
    )
    rarest_members = materialize(_top_n_partners(candidates, "class", n))
    candidate_items = lookup(
        large_basket_items.toDF("other_product_id", "basket"),
        rarest_members,
        ["other_product_id"],
        "inner",
    )
    cooccurrences = salted_join(
        candidate_items.filter("partner_rank = 1").select("class", "basket"),
        candidate_items.select("other_product_id", "other_baskets", "basket"),
        ["basket"],
    )
    pair_counts = cooccurrences.groupBy(
        "class", "other_product_id", "other_baskets"
    ).agg(F.count("*").alias("pair_baskets"))
    return salted_join(
        members.select("class", "product_id"),
        _top_n_partners(pair_counts, "class", n),
        ["class"],
    ).select(_PAIR_KEY)


def _count_shared_large_baskets(
    pairs: DataFrame, large_basket_items: DataFrame
) -> DataFrame:
    """Count the large baskets that contain each pair, checking only the baskets of its rarer product."""
    is_rarer = F.col("product_baskets") <= F.col("other_baskets")
    rare_id, frequent_id = (
        F.when(is_rarer, F.col(left)).otherwise(F.col(right))
        for left, right in (_PAIR_KEY, _PAIR_KEY[::-1])
    )
    eligible_pairs = pairs.filter((F.col("class") != "") & (F.col("other_class") != ""))
    probe_pairs = materialize(
        eligible_pairs.select(
            *_PAIR_KEY, rare_id.alias("rarer"), frequent_id.alias("commoner")
        )
    )
    candidate_baskets = salted_join(
        probe_pairs, large_basket_items.toDF("rarer", "basket"), ["rarer"]
    )
    shared_baskets = candidate_baskets.join(
        large_basket_items.toDF("commoner", "basket"), ["commoner", "basket"], "semi"
    )
    return materialize(shared_baskets.groupBy(_PAIR_KEY).count())


def _top_n_partners(partners: DataFrame, partition_col: str, n: int) -> DataFrame:
    sort_cols = F.desc("pair_baskets"), "other_baskets", "other_product_id"
    ranked = partners.withColumn(
        "partner_rank",
        F.row_number().over(Window.partitionBy(partition_col).orderBy(*sort_cols)),
    )
    return ranked.filter(F.col("partner_rank") <= n)
