"""Spending per customer from raw sales exports, computed as SQL over a named, cached table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.session import new_run_dir
from marketlens.sources import files, sinks

_NUMBER = r"trim({0}) rlike r'^[0-9]+\z' and try_cast(trim({0}) as bigint) is not null"

# A line is a sale if its first three values are whole numbers and the fourth is an amount.
IS_SALE = "coalesce({}, false)".format(" and ".join(
    [_NUMBER.format(c) for c in ("_c0", "_c1", "_c2")] + [r"trim(_c3) rlike r'^-?[0-9]+(\.[0-9]+)?\z'"]))

# Amounts may have more digits than a decimal holds.  They are cut at the point into groups of
# 18 digits, group 0 being the last before the point, and each group is summed on its own.
_GROUP = 18


def _carried(groups: str) -> str:
    """The digits of a number whose groups, lowest first, have grown past 18 digits or below
    zero; ``carry`` is -1 in the end if the number is negative."""
    total = "cast(x + a.carry as decimal(38,0))"
    rest = f"cast(pmod({total}, 1{'0' * _GROUP}BD) as decimal(38,0))"
    return (f"aggregate({groups}, named_struct('digits', '', 'carry', 0L), (a, x) -> named_struct("
            f"'digits', concat(lpad(cast({rest} as string), {_GROUP}, '0'), a.digits), "
            f"'carry', ({total} - {rest}) div 1{'0' * _GROUP}BD))")


SALES_BY_CUSTOMER_QUERY = rf"""
with sale as (
  select distinct try_cast(trim(_c0) as bigint) as transaction_id, try_cast(trim(_c1) as bigint) as customer_id,
         try_cast(trim(_c2) as bigint) as item_id, trim(_c3) like '-%' and trim(_c3) rlike '[1-9]' as refund,
         regexp_extract(trim(_c3), r'^-?0*([0-9]*)', 1) as whole,
         regexp_extract(trim(_c3), r'\.([0-9]*?)0*\z', 1) as fraction
  from Sales where {IS_SALE}),
digits as (
  select customer_id, item_id, refund, explode(transform(
           sequence(-cast(ceil(length(fraction) / {_GROUP}) as int), greatest(cast(ceil(length(whole) / {_GROUP}) as int), 1) - 1),
           g -> named_struct('place', g, 'digits', if(g < 0,
             rpad(substring(fraction, (-g - 1) * {_GROUP} + 1, {_GROUP}), {_GROUP}, '0'),
             reverse(substring(reverse(whole), g * {_GROUP} + 1, {_GROUP})))))) as part
  from sale),
summed as (
  select customer_id, part.place, count(*) as sales, count(distinct item_id) as items,
         sum(if(refund, -1, 1) * cast(coalesce(nullif(part.digits, ''), '0') as decimal({_GROUP},0))) as total
  from digits group by customer_id, part.place),
customer as (
  select customer_id, max(if(place = 0, sales, 0)) as sale_count, max(if(place = 0, items, 0)) as item_count,
         min(place) as lowest, max(place) as highest, map_from_entries(collect_list(struct(place, total))) as totals
  from summed group by customer_id),
ordered as (
  select *, transform(sequence(lowest, highest + 2), g -> cast(coalesce(totals[g], 0) as decimal(38,0))) as parts
  from customer),
signed as (
  select *, if({_carried("parts")}.carry < 0, -1, 1) as sign from ordered),
written as (
  select *, {_carried("transform(parts, x -> cast(x * sign as decimal(38,0)))")}.digits as digits from signed)
select customer_id, sale_count, item_count,
       sign * cast(concat(left(digits, length(digits) + lowest * {_GROUP}), '.', right(digits, -lowest * {_GROUP}))
                   as double) as total_paid
from written"""


def sales_by_customer_from_csv(spark: SparkSession, path: str, output_dir: str | None = None) -> DataFrame:
    """Sales, different items and exact total per customer, from lines ``transaction,customer,
    item,amount``.

    Everything is read as text, header lines included, under the name ``Sales``, which is
    cached for the report and dropped at the end.  Sales exported repeatedly count
    once; amounts are compared and summed with all their digits.  Lines that are no sale, blank
    ones included, go to ``<output>/quarantine``.
    """
    out = output_dir or new_run_dir(spark, "sales_by_customer")
    with sinks.cached_view(files.read_csv_raw(spark, path, columns=4), "Sales"):
        sinks.write_table(spark.sql(f"select * from Sales where not {IS_SALE}"), f"{out}/quarantine", replace=True)
        return sinks.materialize(spark, spark.sql(SALES_BY_CUSTOMER_QUERY), sinks.run_path(out, "table"))
