"""Reports for those who run the rentals and the crawls: revenue, receipts and debts, use of vehicles, recurring errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bopages.functions import redact as R
from bopages.functions import text as T
from bopages.functions import urls as U
from bopages.operators import basket as B
from bopages.operators import captures as C
from bopages.operators import payment as P
from bopages.operators import view as V
from bopages.operators.dom import with_dom
from bopages.plans import basket, common


def revenue(lines: DataFrame) -> DataFrame:
    """Revenue per month and product from basket lines (month, nr, ref, name, price, qtty, subscription)."""
    def known(name: str) -> Column:
        return F.coalesce(name, F.lit(0).cast(T.AMOUNT))

    value = known("price") * known("qtty")
    rows = lines.select(
        "month", F.coalesce(*(F.nullif(T.strip(F.col(c)), F.lit("")) for c in ("ref", "name"))).alias("product"),
        "nr", known("qtty").alias("quantity"), value.alias("value"), F.when(F.col("subscription"), value).alias("subscribed"),
    )
    return rows.groupBy("month", "product").agg(
        F.count_distinct("nr").alias("n_sales"),
        F.count("*").alias("n_lines"),
        F.sum("quantity").cast("decimal(38,4)").alias("quantity"),
        F.sum("value").cast("decimal(38,8)").alias("revenue"),
        F.coalesce(F.sum("subscribed"), F.lit(0)).cast("decimal(38,8)").alias("subscription_revenue"),
    )


def product_revenue(spark: SparkSession, root: str) -> DataFrame:
    """What each product of the rentals' baskets brings in, by the month in which the sale was created."""
    views = basket.gated_views(spark, root).select("nr", "html")
    created = with_dom(views).select("nr", F.trunc(V.header_columns()["created_at"], "month").alias("month"))
    return revenue(B.harmonise(B.basket_lines(views)).join(created, "nr"))


def bookings(rentals: DataFrame) -> DataFrame:
    """Sales per vehicle and week from ``rentals`` (nr, vehicle_nr, semaine); weeks that can't be read share a row per vehicle."""
    semaine = T.strip(F.col("semaine"))
    number = F.regexp_extract(semaine, r"^[0-9]{4}-([0-9]{1,2})\z", 1).try_cast("int")
    week = F.when(number.between(1, 53), F.concat(F.substring(semaine, 1, 5), F.lpad(number.cast("string"), 2, "0")))
    sales = rentals.filter("vehicle_nr is not null").groupBy("vehicle_nr", week.alias("week")).agg(F.array_sort(F.collect_set("nr")).alias("sales"))
    n_sales = F.size("sales").cast("long")
    return sales.select("vehicle_nr", "week", "sales", n_sales.alias("n_sales"), (F.col("week").isNotNull() & (n_sales > 1)).alias("double_booked"))


def vehicle_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Which sales rent each vehicle in each week, and vehicles promised twice."""
    rental = V.rental_columns()
    views = with_dom(basket.gated_views(spark, root).select("nr", "html"))
    return bookings(views.select("nr", *(rental[c].alias(c) for c in ("vehicle_nr", "semaine"))))


def _payment_pages(spark: SparkSession, root: str) -> DataFrame:
    """The latest payment page of each sale, if it is usable."""
    return C.usable(C.latest_of_sales(common.captures(spark, root).filter(U.page_type(F.col("url")) == "payment")))


def receipts(transactions: DataFrame) -> DataFrame:
    """Money received per month and method from transactions (nr, pos, fetched_at, detail_nr, amount, date, paymentmethodnr).

    A transaction that several pages list counts as the page fetched last has it; those without a number are all different ones.
    """
    own = F.when(F.coalesce("detail_nr", F.lit(0)) == 0, F.struct("nr", "pos"))
    row = F.max_by(F.struct("nr", "amount", "date", "paymentmethodnr"), F.struct("fetched_at", "nr", "pos")).alias("t")
    once = transactions.groupBy("detail_nr", own.alias("own")).agg(row).select("t.*")
    date = F.coalesce(T.parse_date(F.col("date")), F.try_to_date(T.find_date(F.col("date")), "yyyy-MM-dd"))
    return once.groupBy(F.trunc(date, "month").alias("month"), "paymentmethodnr").agg(
        F.count("*").alias("n_transactions"), F.count_distinct("nr").alias("n_sales"), F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,4)").alias("received")
    )


def cash_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Money received each month by payment method, every transaction once."""
    pages = _payment_pages(spark, root)
    found = P.transactions(P.with_tables(with_dom(pages.select("nr", "url", "html"))), T.signed_amount)
    return receipts(found.join(pages.select("nr", "fetched_at"), "nr"))


def accounts(sales: DataFrame, printed: DataFrame) -> DataFrame:
    """What each contact owes: ``sales`` (nr, contact_nr, created_at) with their ``printed`` (nr, total_due, total_paid, balance)."""
    is_open = F.col("balance") > 0
    return sales.join(printed, "nr", "left").groupBy("contact_nr").agg(
        F.count("*").alias("n_sales"),
        *(F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,4)").alias(c) for c in ("total_due", "total_paid", "balance")),
        F.count_if(is_open).alias("n_open"),
        F.count_if(F.col("balance").isNull()).alias("n_unknown"),
        F.min(F.when(is_open, F.col("created_at"))).alias("oldest_open"),
    )


def customer_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Amounts due, paid and open of each customer over all their rentals."""
    header = V.header_columns()
    views = with_dom(basket.gated_views(spark, root).select("nr", "html"))
    sales = views.select("nr", *(header[c].alias(c) for c in ("contact_nr", "created_at")))
    return accounts(sales, P.payment_summary(with_dom(_payment_pages(spark, root).select("nr", "html")), T.signed_amount))


def problem(message: Column) -> Column:
    """What an error message has in common with its like: its first line without secrets, addresses and numbers."""
    line = F.regexp_replace(F.regexp_extract(R.redact_text(message), r"(?U)\S[^\r\n]*", 0), r"(?U)\s+\z", "")
    line = F.regexp_replace(line, r"(?U)https?://\S*", "URL")
    return F.regexp_replace(line, r"(?i)(?<![0-9])(?<!http )(?<!http error )[0-9]+", "#")


def recurring_errors(errors: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Errors by ``problem``, with how many sales have had no good outcome since."""
    rows = errors.distinct().select(problem(F.col("error_message")).alias("problem"), "run_id", "nr", "occurred_at")
    good = outcomes.filter(F.col("status").isin("ok", "not_found")).groupBy("nr").agg(F.max("ts").alias("good_at"))
    sales = rows.groupBy("problem", "nr").agg(F.count("*").alias("n"), F.min("occurred_at").alias("first"), F.max("occurred_at").alias("last"))
    still = F.col("nr").isNotNull() & ~F.coalesce(F.col("good_at") > F.col("last"), F.lit(False))
    totals = sales.join(good, "nr", "left").groupBy("problem").agg(
        F.sum("n").alias("n_errors"), F.count("nr").alias("n_sales"), F.count_if(still).alias("n_open"), F.min("first").alias("first_seen"), F.max("last").alias("last_seen")
    )
    runs = rows.groupBy("problem").agg(F.count_distinct("run_id").alias("n_runs"))
    return totals.join(runs, "problem").select("problem", "n_errors", "n_runs", "n_sales", "n_open", "first_seen", "last_seen")


def error_triage(spark: SparkSession, root: str) -> DataFrame:
    """The error log as recurring problems, so that those with most sales still open can be mended first."""
    return recurring_errors(common.table(spark, root, "errors"), common.table(spark, root, "outcomes"))
