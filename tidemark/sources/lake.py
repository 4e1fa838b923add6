"""The gold tables: keyed price bars and unique headlines, stored as Parquet.

Gold prices are partitioned by the UTC date of ``ts``, the key both analytics
filter on, and inside each file rows lie by ticker, newest first. Every stored
bar also keeps ``downloaded_at``, the vendor run it came from (null for history
loaded without one), so that repeated, resumed and streamed loads all agree on
which delivery of a bar wins.

Gold news is append-only: a headline is added once per (ticker, title) and a
stored row always wins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from tidemark.functions import parse_iso_timestamp, utc_date
from tidemark.schemas import GOLD_NEWS, GOLD_NEWS_KEY, GOLD_PRICES, GOLD_PRICES_KEY
from tidemark.session import remove_own, staged, work_dir
from tidemark.sources.keyed import finish_pending, path_exists, publish, replace_rows

PRICE_COLUMNS = [f.name for f in GOLD_PRICES.fields]
NEWS_COLUMNS = [f.name for f in GOLD_NEWS.fields]

#: Up to this many new headlines are sent to the stored ones, which then need no shuffle.
BROADCAST_HEADLINES = 200_000

# Stored layout of gold prices: the declared columns, the delivery they came from
# and the date partition.
GOLD_PRICES_STORED = T.StructType(
    GOLD_PRICES.fields
    + [T.StructField("downloaded_at", T.TimestampType()), T.StructField("date", T.DateType())])


# ----------------------------------------------------------------------- layout

# Gold news columns in their declared order, key first.
GOLD_NEWS_KEY_ORDER = T.StructType([GOLD_NEWS["ticker"], GOLD_NEWS["title"], GOLD_NEWS["ts"], GOLD_NEWS["source"]])


def table_layout() -> list[tuple]:
    """Declared columns of both gold tables: (table, column, type, key position, ordinal)."""
    rows = []
    for table, schema, key in (("gold_prices", GOLD_PRICES, GOLD_PRICES_KEY),
                               ("gold_news", GOLD_NEWS_KEY_ORDER, GOLD_NEWS_KEY)):
        for ordinal, field in enumerate(schema.fields, start=1):
            pos = key.index(field.name) + 1 if field.name in key else None
            rows.append((table, field.name, field.dataType.simpleString(), pos, ordinal))
    return rows


LAYOUT_SCHEMA = "table_name string, column_name string, data_type string, key_position int, ordinal int"


# ----------------------------------------------------------------- gold prices

def winner_order(prefix: str = ""):
    """Order in which deliveries of one bar compete: latest download, then the
    greatest volume, close, high, low and open; nulls lowest."""
    return F.struct(*[F.col(prefix + c) for c in ("downloaded_at", "volume", "close", "high", "low", "open")])


def _clustered_prices(df: DataFrame) -> DataFrame:
    # Range-partition on (date, ticker) so that each file holds whole tickers of
    # one date where it can, and a busy ticker is split over several files.
    return (df.repartitionByRange("date", "ticker")
            .sortWithinPartitions("date", "ticker", F.desc("ts")))


def write_gold_prices(df: DataFrame, path: str, mode: str = "overwrite", dynamic: bool = False) -> None:
    """Write rows in the stored gold price layout."""
    out = df
    if "downloaded_at" not in out.columns:
        out = out.withColumn("downloaded_at", F.lit(None).cast("timestamp"))
    if "date" not in out.columns:
        out = out.withColumn("date", utc_date("ts"))
    (_clustered_prices(out.select(*[f.name for f in GOLD_PRICES_STORED.fields])).write.mode(mode)
        .option("partitionOverwriteMode", "dynamic" if dynamic else "static")
        .partitionBy("date").parquet(path))


def read_gold_prices(spark: SparkSession, path: str, with_load: bool = False) -> DataFrame:
    """Scan gold prices: the seven declared columns (plus downloaded_at and date if asked)."""
    df = spark.read.schema(GOLD_PRICES_STORED).parquet(path)
    return df if with_load else df.select(*PRICE_COLUMNS)


def select_winners(incoming: DataFrame) -> DataFrame:
    """One row per (ticker, ts): the delivery that wins under ``winner_order``.

    Computed as an aggregate, so deliveries of a bar combine before the shuffle.
    """
    cols = PRICE_COLUMNS + ["downloaded_at"]
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), winner_order())
    return (incoming.select(*cols).groupBy("ticker", "ts").agg(best.alias("_w"))
            .select(*[F.col("_w." + c).alias(c) for c in cols]))


def upsert_prices(spark: SparkSession, incoming: DataFrame, path: str) -> dict:
    """Upsert bars into gold prices under key (ticker, ts).

    ``incoming`` holds the declared columns and optionally ``downloaded_at``.
    Rows with a null ticker or ts are returned as rejects and never stored.
    Among deliveries of a key the latest download wins, then the greatest
    (volume, close, high, low, open); an incoming bar replaces the stored one
    unless the stored one came from a later download. A delivery without a
    download time counts as downloaded at load time. Stored keys not in the
    batch are untouched.

    Only the dates the batch touches are read and rewritten: stored rows of
    those dates and the deliveries are reduced to one row per key in a single
    aggregate, staged in the shared checkpoint folder, then published with a
    dynamic partition overwrite. The merge is idempotent, so a load that
    stopped part-way is finished by running it again, with no clean-up.
    """
    # A delivery without a download time counts as downloaded now, so it
    # replaces whatever is stored for its key.
    loaded_at = F.lit(dt.datetime.now(dt.timezone.utc))
    if "downloaded_at" not in incoming.columns:
        incoming = incoming.withColumn("downloaded_at", loaded_at)
    else:
        incoming = incoming.withColumn("downloaded_at", F.coalesce(F.col("downloaded_at"), loaded_at))
    keyed = F.col("ticker").isNotNull() & F.col("ts").isNotNull()
    cols = PRICE_COLUMNS + ["downloaded_at"]

    def publish_into_gold(src: str) -> None:
        write_gold_prices(spark.read.schema(GOLD_PRICES_STORED).parquet(src), path,
                          mode="overwrite", dynamic=True)

    # Arriving rows are read twice below, so parsed once.
    with (staged(spark, incoming.where(keyed).select(*cols).withColumn("date", utc_date("ts")), "arriving-prices") as arriving,
          staged(spark, arriving.select("date").distinct(), "touched-dates") as dates):
        touched = dates.count()
        if touched:
            if not path_exists(spark, path):
                write_gold_prices(spark.createDataFrame([], GOLD_PRICES_STORED), path)
            finish_pending(spark, path, publish_into_gold)

            # Stored rows of the touched dates compete with every delivery; one aggregate
            # keeps the winner per key. A stored row without a download time ranks
            # below any delivery that carries one.
            stored = read_gold_prices(spark, path, with_load=True).join(dates, "date", "left_semi")
            merged = (stored.unionByName(arriving)
                      .groupBy("ticker", "ts")
                      .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), winner_order()).alias("_w"))
                      .select(*[F.col("_w." + c).alias(c) for c in cols]))
            # Staged as it comes out of the aggregate; clustering happens on publish,
            # where the range partitioner samples the staged files rather than
            # recomputing the merge.
            merged_path = work_dir(spark, "gold-prices-merge")
            merged.withColumn("date", utc_date("ts")).write.mode("overwrite").parquet(merged_path)
            publish(spark, path, merged_path, publish_into_gold)
            remove_own(spark, merged_path)
    return {"rejects": incoming.where(~keyed), "touched_dates": touched}


def add_missing_prices(spark: SparkSession, bars: DataFrame, path: str) -> int:
    """Append the bars whose (ticker, ts) gold prices lack; return how many.

    Stored bars always win, also those without a close. Only the dates of ``bars``
    are read, and no stored file is rewritten, so a load that stopped part-way is
    finished by running it again.
    """
    keyed = bars.where("ticker is not null and ts is not null").select(*PRICE_COLUMNS).withColumn("date", utc_date("ts"))
    with staged(spark, keyed, "candidate-prices") as candidates:
        stored = (read_gold_prices(spark, path, with_load=True).join(candidates.select("date").distinct(), "date", "left_semi")
                  .select("date", "ticker", "ts"))
        with staged(spark, candidates.join(stored, ["date", "ticker", "ts"], "left_anti"), "missing-prices") as missing:
            added = missing.count()
            if added:
                write_gold_prices(missing, path, mode="append")
    return added


def undo_deliveries(spark: SparkSession, bad: DataFrame, others: DataFrame, path: str) -> int:
    """Take deliveries back out of gold prices as if they had never been loaded; return the dates touched.

    ``bad`` holds the parsed bars to undo, ``others`` all other deliveries of gold,
    its first stock included (without ``downloaded_at``, where it had none). For
    every key in ``bad`` the winner among ``others`` comes back, or none. Other
    rows stay. A second undo changes nothing.
    """
    cols = PRICE_COLUMNS + ["downloaded_at"]
    keys = bad.where("ticker is not null and ts is not null").select("ticker", "ts", utc_date("ts").alias("date")).distinct()

    def publish_into_gold(src: str) -> None:
        write_gold_prices(spark.read.schema(GOLD_PRICES_STORED).parquet(src), path, mode="overwrite", dynamic=True)

    finish_pending(spark, path, publish_into_gold)
    with staged(spark, keys, "undone-keys") as undone, staged(spark, undone.select("date").distinct(), "touched-dates") as dates:
        touched = dates.count()
        if not touched:
            return 0
        gold = read_gold_prices(spark, path, with_load=True)
        stay = gold.join(dates, "date", "left_semi").join(undone, ["ticker", "ts"], "left_anti")
        back = select_winners(others.join(undone, ["ticker", "ts"], "left_semi"))
        merged = stay.select(*cols).unionByName(back).withColumn("date", utc_date("ts"))
        merged_path = work_dir(spark, "gold-prices-undo")
        merged.write.mode("overwrite").parquet(merged_path)
        if dates.join(spark.read.parquet(merged_path), "date", "left_anti").isEmpty():
            publish(spark, path, merged_path, publish_into_gold)
        else:
            # A date without any bar left: replacing dates cannot empty one, so the whole table is written anew.
            rest = gold.join(dates, "date", "left_anti").select(*cols, "date")
            rest.write.mode("append").parquet(merged_path)
            write_gold_prices(spark.read.schema(GOLD_PRICES_STORED).parquet(merged_path), path)
        remove_own(spark, merged_path)
    return touched


def _without_time(lines: DataFrame) -> DataFrame:
    """Vendor bar lines whose time cannot be read, as they are stored."""
    return lines.where(parse_iso_timestamp("timestamp").isNull()).withColumn("downloaded_at", F.col("downloaded_at").cast("timestamp"))


def replace_price_rejects(bronze: DataFrame, path: str) -> None:
    """Store the lines without a readable bar time as the vendor sent them.

    Each download run has its own folder, which holds what this load of the whole
    run found instead of anything kept for it before.
    """
    (_without_time(bronze).withColumn("slice", F.lit(None).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def add_price_rejects(spark: SparkSession, part: DataFrame, path: str, number: int) -> None:
    """Store the unreadable lines of one part of download runs beside those of other parts.

    The same part loaded again replaces itself. Runs of which a whole load was
    stored already stay as they are.
    """
    found = _without_time(part).withColumn("slice", F.lit(number).cast("bigint"))
    if path_exists(spark, path):
        whole = spark.read.schema(found.schema).parquet(path).where("slice is null").select("batch_id").distinct()
        found = found.join(whole, "batch_id", "left_anti")
    replace_rows(spark, found, path, ["batch_id", "slice"], "batch_id")


# ------------------------------------------------------------------- gold news

def news_first_order(*leading: str):
    """Rank of a headline's candidate rows: ``leading`` columns, then earliest ts,
    then smallest source; nulls last throughout. Use with ``min_by``."""
    parts = []
    for c in list(leading) + ["ts", "source"]:
        parts += [F.col(c).isNull(), F.col(c)]
    return F.struct(*parts)


def first_per_headline(incoming: DataFrame, *leading: str) -> DataFrame:
    """One row per (ticker, title): the first by ``news_first_order``."""
    best = F.min_by(F.struct(*[F.col(c) for c in NEWS_COLUMNS]), news_first_order(*leading))
    return (incoming.groupBy("ticker", "title").agg(best.alias("_w"))
            .select(*[F.col("_w." + c).alias(c) for c in NEWS_COLUMNS]))


def _clustered_news(df: DataFrame) -> DataFrame:
    # Range-partition on ts (descending, nulls last) so files cover disjoint time
    # ranges, and sort each file newest first.
    order = F.desc_nulls_last("ts")
    return df.repartitionByRange(order).sortWithinPartitions(order, "ticker", "title")


def write_gold_news(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    _clustered_news(df.select(*NEWS_COLUMNS)).write.mode(mode).parquet(path)


def read_gold_news(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(GOLD_NEWS).parquet(path).select(*NEWS_COLUMNS)


def insert_unique_news(spark: SparkSession, incoming: DataFrame, path: str, *leading: str) -> int:
    """Append headlines whose (ticker, title) is not stored yet; return how many.

    Rows without ticker or title are never stored. Among new rows of one pair
    the first by ``leading`` columns, then earliest ts, then smallest source
    is kept. Stored rows always win, and the check covers all stored news, not
    only recent dates. Running the same input again appends nothing, which also
    finishes a load that stopped part-way.
    """
    from tidemark.operators.ingest import drop_incomplete_news
    key = list(GOLD_NEWS_KEY)
    with staged(spark, first_per_headline(drop_incomplete_news(incoming), *leading), "arriving-news") as new:
        arrived = new.count()
        if path_exists(spark, path) and arrived:
            stored = read_gold_news(spark, path).select(*key)
            if arrived <= BROADCAST_HEADLINES:
                # The stored keys are filtered where they lie; at most one is left per new headline.
                stored = F.broadcast(stored.join(F.broadcast(new.select(*key)), key, "left_semi").distinct())
            new = new.join(stored, key, "left_anti")
        with staged(spark, new, "added-news") as rows:
            added = rows.count()
            if added:
                write_gold_news(rows, path, mode="append")
    return added


# ------------------------------------------------------------------------ init

def init_lake(spark: SparkSession, root: str, prices_seed: DataFrame | None = None,
              news_seed: DataFrame | None = None) -> list[tuple]:
    """Create gold prices and gold news under ``root`` if absent.

    A missing table is created from its seed (stored history) or empty; an
    existing table and its rows are left untouched. Returns the declared
    layout of both tables.
    """
    prices, news = gold_paths(root)
    if not path_exists(spark, prices):
        seed = prices_seed if prices_seed is not None else spark.createDataFrame([], GOLD_PRICES)
        write_gold_prices(seed.select(*PRICE_COLUMNS), prices)
    if not path_exists(spark, news):
        seed = news_seed if news_seed is not None else spark.createDataFrame([], GOLD_NEWS)
        write_gold_news(seed, news)
    return table_layout()


def gold_paths(root: str) -> tuple[str, str]:
    base = root.rstrip("/")
    return f"{base}/gold/prices", f"{base}/gold/news"


def write_clustered_bars(df: DataFrame, path: str) -> None:
    """Store bars so each ticker's rows lie together, newest first.

    Files hold ranges of (ticker, newest first), so a quiet ticker lies in one
    file and a busy one in several with disjoint time ranges.
    """
    (df.repartitionByRange("ticker", F.desc("ts")).sortWithinPartitions("ticker", F.desc("ts"))
       .write.mode("overwrite").parquet(path))


def write_clustered_news(df: DataFrame, path: str) -> None:
    """Store headlines newest first, in files with disjoint ts ranges."""
    write_gold_news(df, path)


def as_of_utc(text: str) -> dt.datetime:
    """An ISO instant ('2026-10-01T00:00:00Z') as an aware UTC datetime."""
    return dt.datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(dt.timezone.utc)
