"""Sales datasets: the silver table and the analytics built on it.

The gold view needs three breakdowns of the same rows (per city, per city and
category, per city and product). All of them are derived from one
pre-aggregate at (city, country, category, product, day), so the raw rows are
shuffled once. Revenue is summed as exact decimals (``rev``), so that neither the
order nor the re-aggregation matters; amounts that no such decimal holds are
summed beside them as doubles (``beyond``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.constants import EUR_RATES, UNKNOWN_RATE
from strata.functions.columns import exact_sum, month_start, round_half_away, safe_div, utc_date
from strata.operators.aggregates import pick_per_group
from strata.operators.joins import bounded_broadcast, dimension
from strata.operators.windows import period_growth, top_k_per_group
from strata.sources.csv_drop import SALES_NAMES, is_sales_file

SILVER_SALES_COLUMNS = (
    "sale_date", "country_code", "city", "product_category", "product_name", "quantity",
    "unit_price", "currency", "revenue_eur", "revenue_local", "_filename", "_ingested_at",
)
EXACT = "decimal(28,10)"


def revenue_parts(amount: Column) -> list[Column]:
    """Aggregates ``rev`` and ``beyond`` of single amounts."""
    exact = amount.try_cast(EXACT)
    return [F.sum(F.coalesce(exact, F.lit(0).cast(EXACT))).alias("rev"),
            F.sum(F.when(exact.isNull(), amount).otherwise(F.lit(0.0))).alias("beyond")]


def summed_parts() -> list[Column]:
    return [F.sum("rev").alias("rev"), F.sum("beyond").alias("beyond")]


def revenue_total() -> Column:
    """Sum of all amounts that ``rev`` and ``beyond`` hold, as a double."""
    return F.sum("rev").cast("double") + F.sum("beyond")


def convert_currency(rows: DataFrame, rates: Sequence[tuple[str, float]] = EUR_RATES,
                     default_rate: float = UNKNOWN_RATE) -> DataFrame:
    """Attach the euro rate by exact currency match; unknown or NULL currency gets ``default_rate``."""
    spark = rows.sparkSession
    rate_table = dimension(spark, rates, "currency string, rate double")
    joined = rows.join(rate_table, "currency", "left")
    return joined.withColumn("rate", F.coalesce(F.col("rate"), F.lit(float(default_rate))))


def silver_sales(rows: DataFrame, rates: Sequence[tuple[str, float]] = EUR_RATES,
                 default_rate: float = UNKNOWN_RATE, more: Sequence[str] = ()) -> DataFrame:
    """Positive sales lines with local and euro revenue, and the columns in ``more``; NULL category becomes ``Unknown``."""
    positive = rows.where((F.col("quantity") > 0) & (F.col("unit_price") > 0))
    rated = convert_currency(positive, rates, default_rate)
    local = F.col("quantity").cast("double") * F.col("unit_price")
    out = rated.select(
        "*",
        F.coalesce(F.col("product_category"), F.lit("Unknown")).alias("_category"),
        local.alias("revenue_local"),
        (local * F.col("rate")).alias("revenue_eur"))
    out = out.drop("product_category").withColumnRenamed("_category", "product_category")
    return out.select(*SILVER_SALES_COLUMNS, *more)


def sales_cube(silver: DataFrame) -> DataFrame:
    """Pre-aggregate: exact euro revenue per city, country, category, product and day."""
    return silver.groupBy("city", "country_code", "product_category", "product_name", "sale_date").agg(
        *revenue_parts(F.col("revenue_eur")),
        F.count(F.lit(1)).alias("lines"))


def city_revenue(cube: DataFrame) -> DataFrame:
    """Total euro revenue, days with sales and revenue per active day per city and country."""
    days = cube.groupBy("city", "country_code", "sale_date").agg(*summed_parts())
    out = days.groupBy("city", "country_code").agg(
        revenue_total().alias("total_revenue_eur"),
        F.count("sale_date").cast("bigint").alias("active_days"))
    return out.withColumn("daily_avg_revenue_eur",
                          round_half_away(safe_div("total_revenue_eur", "active_days"), 2))


def category_share(cube: DataFrame) -> DataFrame:
    """Euro revenue per city and category, with its share of the city total."""
    cats = cube.groupBy("city", "product_category").agg(*summed_parts())
    city = Window.partitionBy("city")
    total = F.sum("rev").over(city).cast("double") + F.sum("beyond").over(city)
    revenue = F.col("rev").cast("double") + F.col("beyond")
    share = safe_div(revenue * F.lit(100.0), total)
    return cats.select("city", "product_category",
                       revenue.alias("category_revenue_eur"),
                       round_half_away(share, 1).alias("category_share_pct"))


def top_products(cube: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products with the highest euro revenue per city; ties go to the smaller name."""
    products = cube.groupBy("city", "product_name").agg(revenue_total().alias("rev"))
    ranked = top_k_per_group(products, ["city"], [F.desc("rev"), F.asc_nulls_last("product_name")], k)
    return ranked.select("city", F.col("rank").cast("int"), "product_name",
                         F.col("rev").alias("product_revenue_eur"))


def gold_sales_analytics(cube: DataFrame, k: int = 5) -> DataFrame:
    """City totals × the city's category shares × its top products, joined on city alone."""
    a = city_revenue(cube)
    b = category_share(cube).where(F.col("city").isNotNull())
    c = top_products(cube, k).where(F.col("city").isNotNull()).select(
        "city", F.col("product_name").alias("top_product"),
        F.col("product_revenue_eur").alias("top_product_revenue_eur"))
    out = a.join(b, "city", "left").join(c, "city", "left")
    out = out.select("city", "country_code", "total_revenue_eur", "active_days", "daily_avg_revenue_eur",
                     "product_category", "category_revenue_eur", "category_share_pct",
                     "top_product", "top_product_revenue_eur")
    return out.orderBy(F.desc_nulls_last("total_revenue_eur"), F.desc_nulls_last("category_revenue_eur"),
                       "city", "product_category", F.desc_nulls_last("top_product_revenue_eur"), "top_product")


def sales_monthly_growth(cube: DataFrame) -> DataFrame:
    """Monthly euro revenue per city and country and its change from the previous month with sales."""
    monthly = (cube.where(F.col("sale_date").isNotNull())
               .groupBy("city", "country_code", month_start("sale_date").alias("month"))
               .agg(revenue_total().alias("revenue_eur")))
    return period_growth(monthly, ["city", "country_code"], "month", "revenue_eur",
                         prev_name="prev_revenue_eur", growth_name="growth_pct").select(
        "city", "country_code", "month", "revenue_eur", "prev_revenue_eur", "growth_pct")


def city_name_conflicts(silver: DataFrame) -> DataFrame:
    """City names attached to two or more countries; the gold view would merge their breakdowns."""
    per = (silver.where(F.col("city").isNotNull())
           .groupBy("city", "country_code").agg(F.count(F.lit(1)).alias("n")))
    out = per.groupBy("city").agg(
        F.sort_array(F.collect_list("country_code")).alias("countries"),
        F.sum("n").cast("bigint").alias("rows"))
    return out.where(F.size("countries") >= 2)


def unknown_currency_report(silver: DataFrame, rates: Sequence[tuple[str, float]] = EUR_RATES) -> DataFrame:
    """Currencies of positive lines without a euro rate (exact match; NULL its own group): lines and local revenue."""
    known = [c for c, _ in rates]
    unrated = silver.where(F.col("currency").isNull() | ~F.col("currency").isin(*known))
    return unrated.groupBy("currency").agg(
        F.count(F.lit(1)).alias("rows"),
        exact_sum("revenue_local").alias("revenue_local"))


def sales_country_rollup(cube: DataFrame) -> DataFrame:
    """Revenue and row counts per (country, city, category), per (country, city), per country and overall."""
    finest = cube.groupBy("country_code", "city", "product_category").agg(
        *summed_parts(), F.sum("lines").alias("lines"))
    rolled = finest.rollup("country_code", "city", "product_category").agg(
        revenue_total().alias("revenue_eur"),
        F.sum("lines").cast("bigint").alias("rows"),
        (F.lit(3) - F.grouping("country_code") - F.grouping("city") - F.grouping("product_category"))
        .cast("int").alias("level"))
    return rolled.select("level", "country_code", "city", "product_category", "revenue_eur", "rows")


def approx_distinct_products(silver: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct products per city from a mergeable HLL sketch.

    The sketch keeps an exact list of values while it is small, so counts
    below a few hundred are exact; above, the relative error is about 1%.
    """
    est = F.expr(f"hll_sketch_estimate(hll_sketch_agg(product_name, {lg_k}))")
    out = silver.groupBy("city").agg(est.alias("products"))
    return out.select("city", F.round("products").cast("bigint").alias("products"))


def approx_price_quantiles(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of unit price per currency (rank error ≤ n/accuracy)."""
    q = F.percentile_approx("unit_price", [0.5, 0.9], accuracy)
    out = silver.groupBy("currency").agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
    return out.select("currency", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def sales_dedup(rows_with_line: DataFrame) -> DataFrame:
    """One row per audit key (NULL a value), the one from the file's highest line number."""
    keys = ["sale_date", "city", "product_name", "_filename"]
    picked = pick_per_group(rows_with_line, keys, ["line_no"], SALES_NAMES)
    return picked.select(*SALES_NAMES)


def late_arrival_months(rows_with_drop: DataFrame, taken: DataFrame, file_bound: int | None = None) -> DataFrame:
    """Sale months that received lines two or more calendar months after the month ended."""
    arrivals = taken.select("drop_id", "dropped_at")
    dated = rows_with_drop.where(F.col("sale_date").isNotNull()).select("drop_id", "sale_date")
    joined = dated.join(bounded_broadcast(arrivals, file_bound), "drop_id")
    drop_month = month_start(utc_date("dropped_at"))
    sale_month = month_start("sale_date")
    lag_months = F.months_between(drop_month, sale_month)
    late = joined.where(lag_months >= 2).withColumn("sale_month", sale_month)
    return late.groupBy("sale_month").agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.count_distinct("drop_id").alias("drops"),
        F.max("dropped_at").alias("last_dropped_at"))


def daily_city_revenue(cube: DataFrame) -> DataFrame:
    """Euro revenue and line count per city, country and sale day (non-NULL keys)."""
    keyed = cube.where(F.col("sale_date").isNotNull())
    return keyed.groupBy("city", "country_code", "sale_date").agg(
        revenue_total().alias("revenue_eur"),
        F.sum("lines").cast("bigint").alias("lines"))


def sales_weather_daily(cube: DataFrame, weather_daily: DataFrame) -> DataFrame:
    """Daily euro revenue per city beside that city's weather of the same day."""
    sales = daily_city_revenue(cube).where(F.col("city").isNotNull() & F.col("country_code").isNotNull())
    w = weather_daily.select(
        "city", F.col("country").alias("country_code"), F.col("date").alias("sale_date"),
        "avg_temperature_c", "total_precipitation_mm")
    return sales.join(w, ["city", "country_code", "sale_date"], "left")


def sales_price_inflation(silver: DataFrame, econ: DataFrame) -> DataFrame:
    """Price change per country and year over products sold in both years, beside the official inflation.

    A product's price is what its units cost on average in a year; each product and currency weighs the same.
    """
    product = ["country_code", "product_name", "currency"]
    prices = silver.where("sale_date is not null").dropna(subset=product).groupBy(*product, F.year("sale_date").alias("year")).agg(
        safe_div(exact_sum("revenue_local"), F.sum("quantity")).alias("price"))
    by_year = Window.partitionBy(*product).orderBy("year")
    matched = prices.select("country_code", "year", "price", F.lag("price").over(by_year).alias("before"),
                            F.lag("year").over(by_year).alias("year_before")).where("year_before = year - 1")
    index = matched.groupBy("country_code", "year").agg(
        F.count(F.lit(1)).alias("matched_prices"), (100 * F.exp(F.avg(F.ln("price") - F.ln("before")))).alias("price_index"))
    return index.join(econ.select("country_code", "year", "inflation_pct"), ["country_code", "year"], "left")


def rain_sales_effect(cube: DataFrame, days: DataFrame) -> DataFrame:
    """What each product category earns on rainy and on dry days: ``product_category, city_months, rainy_eur, dry_eur, factor``.

    ``days`` has one row per city, country and sale date with its precipitation. Only city-months with both kinds of day count, each
    as much as any other; a category without sales on a day earned 0 there.
    """
    month = ["city", "country_code", "month"]
    known = days.where("total_precipitation_mm is not null").select(
        "city", "country_code", "sale_date", F.trunc("sale_date", "month").alias("month"), (F.col("total_precipitation_mm") > 0).alias("rainy"))
    months = known.groupBy(*month).agg(F.count_if("rainy").alias("rainy_days"), F.count_if(~F.col("rainy")).alias("dry_days")).where(
        "rainy_days > 0 and dry_days > 0")
    counted = known.join(months, month).select(
        "city", "country_code", "sale_date", "rainy", F.when(F.col("rainy"), F.col("rainy_days")).otherwise(F.col("dry_days")).alias("alike"))
    earned = cube.groupBy("city", "country_code", "sale_date", "product_category").agg(revenue_total().alias("eur"))
    joined = earned.join(counted, ["city", "country_code", "sale_date"])
    total = months.select(F.count(F.lit(1))).scalar()
    part = F.col("eur") / F.col("alike")
    sums = joined.groupBy("product_category").agg(F.coalesce(F.sum(F.when(F.col("rainy"), part)), F.lit(0.0)).alias("rainy"),
                                                  F.coalesce(F.sum(F.when(~F.col("rainy"), part)), F.lit(0.0)).alias("dry"))
    means = sums.select("product_category", total.alias("city_months"), (F.col("rainy") / total).alias("rainy_eur"), (F.col("dry") / total).alias("dry_eur"))
    return means.withColumn("factor", F.try_divide("rainy_eur", "dry_eur"))


def sales_line_accounting(drop_files: DataFrame, drop_lines: DataFrame, header_check: DataFrame, parsed: DataFrame,
                          file_bound: int | None = None, rates: Sequence[tuple[str, float]] = EUR_RATES) -> DataFrame:
    """What became of every landed line: ``landed_month, outcome, lines, files``.

    Lines that never reach a parser are counted per file, without reading their text; the others by how parsing and the sales table
    treat them. Every line has one outcome, so the counts add up to all lines.
    """
    earns = F.coalesce((F.col("quantity") > 0) & (F.col("unit_price") > 0), F.lit(False))
    has_rate = F.coalesce(F.col("currency").isin([c for c, _ in rates]), F.lit(False))
    fate = F.coalesce("reason", F.when(~earns, "not_positive").when(~has_rate, "no_rate").otherwise("counted"))
    data = parsed.groupBy("drop_id", fate.alias("outcome")).agg(F.count(F.lit(1)).alias("lines"))
    # Per file: all its lines, and those that are no data lines of an accepted file.
    totals = drop_lines.groupBy("drop_id").agg(F.count(F.lit(1)).alias("lines"), F.count_if(F.col("line_no") < 2).alias("heads"))
    files = drop_files.select("drop_id", "file_name", F.trunc(utc_date("dropped_at"), "month").alias("landed_month"))
    taken = header_check.select("drop_id", "ok")
    known = totals.join(bounded_broadcast(files, file_bound), "drop_id", "left").join(bounded_broadcast(taken, file_bound), "drop_id", "left")
    why = (F.when(F.col("file_name").isNull(), "no_file").when(~is_sales_file(F.col("file_name")), "not_csv")
           .when(F.col("ok").isNull(), "repeated_name").when(~F.col("ok"), "rejected_file").otherwise("header"))
    rest = known.select("drop_id", why.alias("outcome"), F.when(F.col("ok"), F.col("heads")).otherwise(F.col("lines")).alias("lines")).where("lines > 0")
    months = bounded_broadcast(files.select("drop_id", "landed_month"), file_bound)
    return data.unionByName(rest).join(months, "drop_id", "left").groupBy("landed_month", "outcome").agg(
        F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("files"))
