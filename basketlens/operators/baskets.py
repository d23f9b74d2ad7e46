"""Build the training corpus: each shopper's purchases as a chronological sequence of words."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.concurrency import run_concurrently
from basketlens.config import Embedding, TrainingRules
from basketlens.functions.numbers import integer_divide
from basketlens.functions.text import normalize_word, ends_in_digit
from basketlens.keys import SHOPPER_KEY
from basketlens.operators.ranking import with_position
from basketlens.operators.sales import aggregate_totals
from basketlens.operators.skew import lookup_join
from basketlens.sources.scratch import materialize
from basketlens.sources.small_tables import create_literal_df, collect_small_table

_BASKET_ORDER = ("untimed", "trxn_time", "ticket_id", "item_id", "word")


def select_training_stores(sales: DataFrame, rules: TrainingRules) -> DataFrame:
    """Select each territory's top and upper-median store by sales, plus the fixed stores."""
    territory_window = Window.partitionBy("territory_code")
    cumulative_count = F.count("*").over(territory_window.orderBy("sales_amt"))
    candidates = (
        aggregate_totals(sales, "territory_code", "store_code")
        .filter(
            F.col("territory_code").isin(*rules.territories) & F.isnotnull("sales_amt")
        )
        .withColumn(
            "upper_half", 2 * cumulative_count > F.count("*").over(territory_window)
        )
        .filter("upper_half")
    )
    selected_stores = candidates.select(
        "store_code",
        (
            F.rank().over(territory_window.orderBy(F.desc("sales_amt"), "store_code"))
            == 1
        ).alias("is_top"),
        (F.rank().over(territory_window.orderBy("sales_amt", "store_code")) == 1).alias(
            "is_median"
        ),
        F.lit(False).alias("is_fixed"),
    ).filter("is_top OR is_median")
    fixed_stores = create_literal_df(
        sales.sparkSession,
        [(store, False, False, True) for store in rules.fixed_stores],
        "store_code string, is_top boolean, is_median boolean, is_fixed boolean",
    )
    flag_aggs = (
        F.bool_or(name).alias(name) for name in ("is_top", "is_median", "is_fixed")
    )
    return (
        selected_stores.unionByName(fixed_stores).groupBy("store_code").agg(*flag_aggs)
    )


def training_extract(
    sales: DataFrame, detail: DataFrame, rules: TrainingRules
) -> DataFrame:
    """Left join the training stores' lines to item detail, repeating a line for each match."""
    line_cols = ("store_code", "member_card", "trxn_time", "ticket_id", "item_id")
    name_cols = ("brand_family", "family_chn_name")
    lines, item_names = run_concurrently(
        sales.sparkSession,
        lambda: _filter_training_lines(sales, rules),
        lambda: materialize(detail.select("item_id", *name_cols)),
    )
    return lookup_join(
        lines.select(*line_cols), item_names, ["item_id"], "left"
    ).select(*line_cols, *name_cols)


def basket_words(extract: DataFrame, embedding: Embedding) -> DataFrame:
    """Return each non-empty ``word`` for this embedding, with its shopper key and sort columns."""
    return (
        extract.withColumn(
            "word", normalize_word(embedding.word_column, embedding.dropped_characters)
        )
        .filter("word != ''")
        .withColumn("untimed", F.isnull("trxn_time"))
        .select(*SHOPPER_KEY, *_BASKET_ORDER)
    )


def build_baskets(words: DataFrame, piece_words: int) -> DataFrame:
    """Collect each shopper's words in order, split into numbered chunks of ``piece_words``.

    No task holds more than one chunk of a basket. Most baskets fit in a single chunk and need one
    shuffle; only oversized baskets, such as a house card's, are assigned positions first.
    """
    basket_sizes = words.groupBy(*SHOPPER_KEY).count()
    oversized_baskets = materialize(basket_sizes.filter(F.col("count") > piece_words))
    chunked = lookup_join(
        words, oversized_baskets, SHOPPER_KEY, "left_anti"
    ).withColumns({"copies": F.lit(1), "piece": F.lit(0)})
    if not oversized_baskets.isEmpty():
        words_to_chunk = lookup_join(words, oversized_baskets, SHOPPER_KEY, "left_semi")
        chunked = chunked.unionByName(_split_into_chunks(words_to_chunk, piece_words))
    runs = F.sort_array(F.collect_list(F.struct(*_BASKET_ORDER, "copies")))
    expanded_words = F.flatten(
        F.transform(runs, lambda run: F.array_repeat(run.word, run.copies))
    )
    return chunked.groupBy("store_code", "member_card", "piece").agg(
        F.sum("copies").cast("int").alias("n_words"), expanded_words.alias("words")
    )


def build_vocabulary_report(
    words: DataFrame, embedding: Embedding, anchors: Iterable[str]
) -> DataFrame:
    """Report each purchased or anchor word's frequency and whether it meets ``min_count``."""
    word_counts = words.groupBy("word").agg(
        F.count("*").alias("occurrences"),
        F.count_distinct(*SHOPPER_KEY).alias("shoppers"),
    )
    anchor_words = create_literal_df(
        words.sparkSession,
        [(word, True) for word in anchors],
        "word string, is_anchor boolean",
    )
    return (
        word_counts.join(anchor_words, "word", "full")
        .fillna({"occurrences": 0, "shoppers": 0, "is_anchor": False})
        .select(
            F.lit(embedding.axis).alias("axis"),
            "word",
            "occurrences",
            "shoppers",
            (F.col("occurrences") >= embedding.min_count).alias("kept"),
            "is_anchor",
        )
    )


def _filter_training_lines(sales: DataFrame, rules: TrainingRules) -> DataFrame:
    if not rules.all_stores:
        stores = collect_small_table(
            select_training_stores(sales, rules), "training stores"
        )
        sales = sales.filter(
            F.col("store_code").isin([store.store_code for store in stores])
        )
    return (
        sales.filter(ends_in_digit("member_card")) if rules.digit_cards_only else sales
    )


def _split_into_chunks(words: DataFrame, piece_words: int) -> DataFrame:
    """Run-length encode duplicate rows and assign chunks, splitting runs at chunk boundaries."""
    runs = words.groupBy(*SHOPPER_KEY, *_BASKET_ORDER).agg(F.count("*").alias("copies"))
    start = F.col("position")
    end = F.expr("position + copies")
    chunk_ids = F.sequence(
        integer_divide(start, piece_words), integer_divide(end - 1, piece_words)
    )
    chunk_start = F.col("piece") * piece_words
    overlap = F.least(end, chunk_start + piece_words) - F.greatest(start, chunk_start)
    return (
        with_position(runs, SHOPPER_KEY, _BASKET_ORDER, "copies")
        .withColumn("piece", F.explode(chunk_ids))
        .withColumns(
            {"copies": overlap.cast("int"), "piece": F.col("piece").cast("int")}
        )
        .drop("position")
    )
