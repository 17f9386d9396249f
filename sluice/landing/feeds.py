"""Price and member feeds in several formats, conformed to one schema each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.columns import money_text_to_decimal
from sluice.operators.unify import conform, stack
from sluice.sources.files import CORRUPT_COLUMN

PRICE_SCHEMA = (
    "feed string, store_id int, item_code string, observed_on date, price decimal(10,2), "
    "currency string, channel string"
)
TYPED_JSON_PRICE_SCHEMA = (
    "store bigint, item string, date timestamp_ntz, price decimal(10,2), cur string, channel string"
)
MEMBER_SCHEMA = "source string, member_id string, name string, email string, city string"


def typed_json_prices(records: DataFrame, keep_corrupt: bool = True) -> DataFrame:
    """Price JSON records read as text, typed: store, item, date, price, cur, channel.

    ``price`` is the number given or the text without a leading ``$``. A line
    that did not parse keeps only its raw text in ``corrupt_record``.
    """
    cols = [
        F.trim("store").try_cast("bigint").alias("store"),
        F.col("item"),
        F.col("date").try_cast("timestamp_ntz").alias("date"),
        money_text_to_decimal(F.col("price")).alias("price"),
        F.col("cur"),
        F.col("channel"),
    ]
    if keep_corrupt:
        cols.append(F.col(CORRUPT_COLUMN).alias("corrupt_record"))
    return records.select(*cols)


def _upper_trim(c):
    return F.upper(F.trim(c))


def unify_prices(price_obs: DataFrame, csv_records: DataFrame, json_records: DataFrame) -> DataFrame:
    """Stack the typed, CSV and JSON price feeds into ``PRICE_SCHEMA``.

    Only records that parse are kept: CSV records with the header's field
    count, JSON lines that parse. Currency is upper-cased and trimmed.
    """
    typed = conform(
        price_obs,
        PRICE_SCHEMA,
        {
            "observed_on": F.to_date("observed_at"),
            "price": F.col("price_cents").cast("decimal(20,0)") / F.lit(100),
            "currency": _upper_trim(F.col("currency")),
        },
        feed="parquet",
    )
    csv = conform(
        csv_records.where(F.col(CORRUPT_COLUMN).isNull()),
        PRICE_SCHEMA,
        {
            "store_id": F.trim("store_id"),
            "observed_on": F.trim("observed_on"),
            "price": F.trim("price"),
            "currency": _upper_trim(F.col("currency")),
        },
        feed="csv",
    )
    json = conform(
        json_records.where(F.col(CORRUPT_COLUMN).isNull()),
        PRICE_SCHEMA,
        {
            "store_id": F.trim("store"),
            "item_code": F.col("item"),
            "observed_on": F.col("date").try_cast("timestamp_ntz").cast("date"),
            "price": money_text_to_decimal(F.col("price")),
            "currency": _upper_trim(F.col("cur")),
        },
        feed="json",
    )
    return stack([typed, csv, json])


def yearly_prices(prices: DataFrame) -> DataFrame:
    """Per item and year: observations and mean price (positive prices only)."""
    return (
        prices.where(F.col("price") > 0)
        .groupBy("item_code", F.year("observed_on").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("observations"),
            (F.sum("price").cast("double") / F.count(F.lit(1))).alias("avg_price"),
        )
    )


def forecast_next_year(yearly: DataFrame, year: int | None = None) -> DataFrame:
    """Per item: a least-squares trend of the yearly mean price, for ``year`` or one year ahead.

    The fit weighs every year with observations equally; an item seen in a
    single year is forecast flat. The forecast is never below zero.
    """
    per_item = yearly.where(F.col("year").isNotNull()).groupBy("item_code").agg(
        F.count(F.lit(1)).alias("years_observed"),
        F.max("year").alias("last_year"),
        F.max_by("avg_price", "year").alias("last_avg_price"),
        F.regr_slope("avg_price", "year").alias("slope"),
        F.regr_intercept("avg_price", "year").alias("intercept"),
        F.sum("observations").alias("observations"),
    )
    nxt = F.col("last_year") + 1 if year is None else F.lit(year)
    trend = F.col("intercept") + F.col("slope") * nxt
    forecast = F.when(F.col("years_observed") >= 2, trend).otherwise(F.col("last_avg_price"))
    return per_item.select(
        "item_code",
        nxt.cast("int").alias("forecast_year"),
        F.round(F.greatest(forecast, F.lit(0.0)), 2).alias("forecast_avg_price"),
        F.col("last_avg_price"),
        F.coalesce(F.col("slope"), F.lit(0.0)).alias("yearly_change"),
        F.col("years_observed").cast("int"),
        F.col("observations").cast("bigint"),
    )


def backtest_forecast(yearly: DataFrame, year: int) -> DataFrame:
    """The forecast for a year that is known, made from earlier years alone.

    One row per item with prices both in that year and before. ``error`` is the
    forecast's distance from the mean price by that price, ``naive_error`` that
    of the last mean price before.
    """
    made = forecast_next_year(yearly.where(F.col("year") < year), year)
    seen = yearly.where(F.col("year") == year).select("item_code", F.col("avg_price").alias("actual_price"))
    # Prices are positive, a falling trend included.
    forecast, last = F.greatest("forecast_avg_price", F.lit(0.01)), F.col("last_avg_price")
    off = lambda price: F.abs(price - F.col("actual_price")) / F.col("actual_price")
    return made.join(seen, "item_code").select(
        "item_code",
        last.alias("last_price"),
        forecast.alias("forecast_price"),
        "actual_price",
        off(forecast).alias("error"),
        off(last).alias("naive_error"),
    )


def _email(c):
    return F.lower(F.trim(c))


def unify_members(docs: DataFrame, exports: DataFrame) -> DataFrame:
    """Stack the members collection and the JSON exports into ``MEMBER_SCHEMA``.

    ``member_id`` is the document id or the export's ``_id.$oid``; ``city``
    comes from the nested address or a flat field; email is lower-cased and
    trimmed.
    """
    a = conform(
        docs,
        MEMBER_SCHEMA,
        {"member_id": F.col("doc_id"), "email": _email(F.col("email")), "city": F.col("address.city")},
        source="docs",
    )
    b = conform(
        exports.where(F.col(CORRUPT_COLUMN).isNull()),
        MEMBER_SCHEMA,
        {
            "member_id": F.col("_id.`$oid`"),
            "email": _email(F.col("email")),
            "city": F.coalesce(F.col("address.city"), F.col("city")),
        },
        source="export",
    )
    return stack([a, b])


def flatten_member_export(exports: DataFrame, with_corrupt: bool = True) -> DataFrame:
    """A members export with ``oid`` in place of ``_id``, in a fixed column order.

    ``exports`` is read with ``sluice.landing.families.MEMBERS_JSON``, so a
    field that no record holds is null and points are text in every delivery.
    With ``with_corrupt`` the raw text of lines that did not parse is kept in
    ``corrupt_record``.
    """
    cols = [F.col("_id.`$oid`").alias("oid"), "name", "email", "address", "city", "tags", "points"]
    if with_corrupt:
        cols.append(F.col(CORRUPT_COLUMN).alias("corrupt_record"))
    return exports.select(*cols)
