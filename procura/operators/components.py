"""Connected components of a bipartite graph.

Left vertices carry numeric ids (e.g. vendors), right vertices any key (e.g.
materials).  All left neighbours of a right vertex belong together, so each
is linked to the smallest of them; :mod:`procura.operators.graph` joins these
links in a number of rounds that grows with the logarithm of the longest
chain.  A hot right vertex (one material on a tenth of all lines) is reduced
to its smallest neighbour by partial aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.operators.graph import connected_components


def bipartite_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(``left``, ``component_id``) for every left vertex with an edge.

    ``edges`` holds non-null ``left`` and ``right`` columns; repeats are fine.
    ``component_id`` is the smallest left id of the component.
    """
    pairs = edges.select(left, right).distinct()
    smallest = pairs.groupBy(right).agg(F.min(left).alias("_smallest"))
    components = connected_components(pairs.join(smallest, right), left, "_smallest")
    return (
        pairs.select(left).distinct()
        .join(components.withColumnRenamed("node", left), left, "left")
        .select(left, F.coalesce("component", left).alias("component_id"))
    )
