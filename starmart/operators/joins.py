"""Joins of the star: dimension lookups and the flat analytical view."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Attributes each dimension contributes to the analytical view, in view order.
VIEW_CUSTOMER_COLUMNS = ("city", "state", "customer_segment")
VIEW_PRODUCT_COLUMNS = ("category", "sub_category", "unit_price")
VIEW_REGION_COLUMNS = ("region_name", "zone")
VIEW_DATE_COLUMNS = ("date", "month_name", "quarter", "year", "is_weekend")


def left_join_dimension(
    fact: DataFrame, dim: DataFrame, on: str, cols: Sequence[str], broadcast: bool = False
) -> DataFrame:
    """Left equi-join bringing ``cols`` of ``dim``; a repeated dimension key repeats fact rows.

    ``broadcast`` is for dimensions whose size is bounded whatever the data size (a fixed
    region list, a calendar).  Growing dimensions are left to the optimizer, which broadcasts
    them at run time only when their measured size is under the broadcast threshold and
    otherwise shuffles, splitting skewed keys.
    """
    side = dim.select(on, *cols)
    if broadcast:
        side = F.broadcast(side)
    return fact.join(side, on, "left")


def analytical_view(
    sales: DataFrame, customers: DataFrame, products: DataFrame, region: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Cleaned sales with customer, product, region and calendar attributes: 23 columns.

    NULL keys match nothing, and a sale without a matching dimension row keeps NULLs there.
    The dimensions that grow come first: their joins may shuffle the sales, which are narrow until then.
    """
    view = left_join_dimension(sales, customers, "customer_id", VIEW_CUSTOMER_COLUMNS)
    view = left_join_dimension(view, products, "product_id", VIEW_PRODUCT_COLUMNS)
    view = left_join_dimension(view, region, "region_id", VIEW_REGION_COLUMNS)
    view = left_join_dimension(view, calendar, "date_id", VIEW_DATE_COLUMNS, broadcast=True)
    return view.select(
        *sales.columns,
        *VIEW_CUSTOMER_COLUMNS,
        *VIEW_PRODUCT_COLUMNS,
        *VIEW_REGION_COLUMNS,
        *VIEW_DATE_COLUMNS,
    )
