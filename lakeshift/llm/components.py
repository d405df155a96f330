"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lakeshift.operators.groups import connected_groups


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in links (a, b); the component is named by its smallest node.

    Loops and repeated links do no harm; nodes without links are not listed.
    """
    return connected_groups(links).withColumnRenamed("root", "component")
