"""Reports on revenue, receivables, shop sales and equipment rentals."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotflow.config import DEFAULTS, ClubConfig
from slotflow.functions.dates import elapsed_months, truncate_to_month
from slotflow.functions.numbers import sum_money
from slotflow.operators.intervals import compute_coverage
from slotflow.operators.joins import join_dimension
from slotflow.operators.ordering import get_top_n_per_group
from slotflow.plans.activities import with_product
from slotflow.plans.club import Club


def _aggregate_monthly_product_sales(
    sales: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate sales by product and month, before the product join because sales are skewed to a few products."""
    totals = (
        sales.filter("transaction_date IS NOT NULL")
        .groupBy("product_id", truncate_to_month("transaction_date").alias("month"))
        .agg(
            F.count("*").alias("sale_count"), sum_money("total_amount").alias("revenue")
        )
    )
    return with_product(totals, products)


def monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return invoice and shop revenue by category and month, with a year-to-date total."""
    club = Club(spark, source_dir)
    invoice_revenue = (
        club["fct_invoice_line_items"]
        .filter("invoice_date IS NOT NULL")
        .withColumn("month", truncate_to_month("invoice_date"))
        .selectExpr(
            "'invoice' AS channel",
            "category",
            "month",
            "1L AS line_count",
            "line_amount AS revenue",
        )
    )
    shop_revenue = _aggregate_monthly_product_sales(
        club["stg_sales_transactions"], club["dim_products"]
    ).selectExpr(
        "'shop' AS channel",
        "product_category AS category",
        "month",
        "sale_count AS line_count",
        "revenue",
    )
    ytd_window = Window.partitionBy("channel", "category", F.year("month")).orderBy(
        "month"
    )
    return (
        invoice_revenue.unionByName(shop_revenue)
        .groupBy("channel", "category", "month")
        .agg(
            F.sum("line_count").alias("line_count"),
            sum_money("revenue").alias("revenue"),
        )
        .withColumn(
            "revenue_ytd", F.sum("revenue").over(ytd_window).cast("decimal(20,2)")
        )
    )


def top_products(spark: SparkSession, source_dir: str, places: int = 3) -> DataFrame:
    """Return the top ``places`` products by revenue for each month and category."""
    club = Club(spark, source_dir)
    sales = club["stg_sales_transactions"].dropna(subset=["product_id", "total_amount"])
    sort_order = [F.desc("revenue"), F.asc("product_id")]
    monthly_sales = _aggregate_monthly_product_sales(sales, club["dim_products"])
    return get_top_n_per_group(
        monthly_sales, ["month", "product_category"], sort_order, places, "place"
    ).select(
        "month",
        "product_category",
        "place",
        "product_id",
        "product_name",
        "sale_count",
        "revenue",
    )


def receivables_ageing(
    spark: SparkSession, source_dir: str, config: ClubConfig = DEFAULTS
) -> DataFrame:
    """Return the count and amount of unpaid invoices at each month end, bucketed by days overdue."""
    start_date = F.lit(config.start_date)
    # Months are indexed from the calendar start date. An invoice is open through the month before it is paid.
    first_open_month = F.greatest(elapsed_months(start_date, "invoice_date"), F.lit(0))
    last_open_month = (
        F.least(
            elapsed_months(start_date, "paid_date"),
            elapsed_months(start_date, F.lit(config.as_of) + 1),
        )
        - 1
    )
    # Pre-aggregate invoices with the same open months and due date before exploding by month.
    invoice_groups = (
        Club(spark, source_dir, config)["invoices"]
        .filter(
            "invoice_date IS NOT NULL AND (paid_date IS NOT NULL OR NOT status <=> 'Paid')"
        )
        .groupBy(
            first_open_month.alias("first_open"),
            last_open_month.alias("last_open"),
            "due_date",
        )
        .agg(F.count("*").alias("invoices"), F.sum("total_amount").alias("amount"))
        .filter("first_open <= last_open")
    )
    days_overdue = F.datediff("month_end", "due_date")
    bucket = (
        F.when(days_overdue <= 0, "not due")
        .when(days_overdue <= 30, "1-30")
        .when(days_overdue <= 60, "31-60")
        .when(days_overdue <= 90, "61-90")
        .when(days_overdue > 90, "over 90")
        .otherwise("no due date")
    )
    return (
        invoice_groups.withColumn(
            "month", F.explode(F.sequence("first_open", "last_open"))
        )
        .withColumn("month_end", F.last_day(F.add_months(start_date, "month")))
        .groupBy("month_end", bucket.alias("bucket"))
        .agg(
            F.sum("invoices").alias("invoice_count"),
            sum_money("amount").alias("open_amount"),
        )
    )


def rentals_out_per_day(
    spark: SparkSession, source_dir: str, config: ClubConfig = DEFAULTS
) -> DataFrame:
    """Count the units rented out per product and day, flagging counts that exceed the stock quantity."""
    club = Club(spark, source_dir, config)
    interval_bounds = {
        "starts": F.unix_date(F.greatest("rental_date", F.lit(config.start_date))),
        "ends": F.unix_date(F.least("return_date", F.lit(config.as_of))) + 1,
    }
    rentals = (
        club["stg_equipment_rentals"]
        .dropna(subset=["product_id", "rental_date"])
        .withColumns(interval_bounds)
    )
    active_intervals = compute_coverage(rentals, ["product_id"]).filter("depth > 0")
    return join_dimension(
        active_intervals, club["dim_products"], ["product_id"], ["stock_quantity"]
    ).selectExpr(
        "product_id",
        "explode(sequence(date_from_unix_date(starts), date_from_unix_date(ends - 1))) AS date_key",
        "depth AS units_out",
        "depth > stock_quantity AS above_stock",
    )
