"""Protecting a published turnover table from revealing single enterprises.

A cell is sensitive if few enterprises or one dominant enterprise make it up.
Withholding it alone is not enough, since totals give it away. A table with
totals is a graph: regions and divisions (and the totals, as one more of each) are
nodes, cells are edges, and every node is an equation between its cells. A
withheld cell can be calculated exactly if no other way through withheld cells
joins its region to its division. So each sensitive cell is closed into a ring of
withheld cells, with as few further ones as possible.
"""

from __future__ import annotations

from collections import defaultdict, deque

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizregister.operators.statistics import industry_division

Cell = tuple[str | None, str | None]
Graph = dict[tuple, dict[tuple, Cell]]


def _graph(cells) -> Graph:
    graph = defaultdict(dict)
    for cell in cells:
        a, b = ("region", cell[0]), ("division", cell[1])
        graph[a][b] = graph[b][a] = cell
    return graph


def derivable(withheld: set[Cell]) -> set[Cell]:
    """The withheld cells that can be calculated from the open ones: those in no ring of withheld cells."""
    graph, order, lowest, found = _graph(withheld), {}, {}, set()
    for root in graph:
        if root in order:
            continue
        order[root] = lowest[root] = len(order)
        path = [(root, None, iter(graph[root].items()))]
        while path:
            node, came_by, ways = path[-1]
            for other, cell in ways:
                if cell == came_by:
                    continue
                if other in order:
                    lowest[node] = min(lowest[node], order[other])
                else:
                    order[other] = lowest[other] = len(order)
                    path.append((other, cell, iter(graph[other].items())))
                    break
            else:
                path.pop()
                if path:
                    before = path[-1][0]
                    lowest[before] = min(lowest[before], lowest[node])
                    if lowest[node] > order[before]:
                        found.add(came_by)
    return found


def _ring(graph: Graph, cell: Cell, withheld: set[Cell]) -> list[Cell]:
    """Open cells that close a ring around ``cell``, as few as possible."""
    start, goal = ("region", cell[0]), ("division", cell[1])
    needed, came, queue = {start: 0}, {}, deque([start])
    while queue:
        node = queue.popleft()
        for other, way in graph[node].items():
            more = needed[node] + (way not in withheld)
            if way != cell and more < needed.get(other, len(graph) + 1):
                needed[other], came[other] = more, (node, way)
                (queue.append if way not in withheld else queue.appendleft)(other)
    ring = []
    while goal != start:
        if goal not in came:
            return []  # a table of a single row or column
        goal, way = came[goal]
        ring.append(way)
    return [way for way in ring if way not in withheld]


def protecting_cells(cells: dict[Cell, int], sensitive: set[Cell]) -> set[Cell]:
    """Cells to withhold besides the sensitive ones; none of them could be opened.

    ``cells`` has the turnover of every cell, totals under None. At most three
    are added for a sensitive cell, because the totals close a ring of four.
    Of cells that could be opened again, those with the largest turnover are.
    """
    graph, withheld = _graph(cells), set(sensitive)
    for cell in sorted(sensitive, key=lambda c: (-cells[c], str(c))):
        if cell in derivable(withheld):
            withheld.update(_ring(graph, cell, withheld))
    exposed = derivable(withheld)
    while True:
        for cell in sorted(withheld - sensitive, key=lambda c: (-cells[c], str(c))):
            if derivable(withheld - {cell}) <= exposed:
                withheld.remove(cell)
                break
        else:
            return withheld - sensitive


def protect_turnover_table(enterprises: DataFrame, fewest: int = 3, dominance: float = 0.75) -> DataFrame:
    """Turnover by region and industry division with totals, safe to publish.

    ``enterprises`` has ``region, sic07, ent_turnover``; those without turnover
    don't count. A null region or division marks a total. ``status`` is
    "sensitive" for rows of fewer than ``fewest`` enterprises or with one that has
    more than ``dominance`` of the turnover, "protecting" for rows withheld
    to protect others, else "open". ``turnover`` is null where it is withheld.

    The table to be published has a row for each region and division, and so
    fits on the driver, where the rows to withhold are chosen.
    """
    spark = enterprises.sparkSession
    table = (enterprises.where("ent_turnover > 0")
             .select(F.coalesce("region", F.lit("")).alias("region"),
                     industry_division(F.col("sic07")).alias("division"), "ent_turnover")
             .cube("region", "division")
             .agg(F.count("*").alias("enterprises"), F.sum("ent_turnover").cast("bigint").alias("turnover"),
                  F.max("ent_turnover").alias("largest")).collect())
    cells = {(r.region, r.division): r.turnover for r in table}
    sensitive = {(r.region, r.division) for r in table if r.enterprises < fewest or r.largest > dominance * r.turnover}
    protecting = protecting_cells(cells, sensitive)
    status = lambda cell: "sensitive" if cell in sensitive else "protecting" if cell in protecting else "open"
    rows = [(r.region, r.division, r.enterprises, r.turnover, status((r.region, r.division))) for r in table]
    rows = [(*r[:3], r[3] if r[4] == "open" else None, r[4]) for r in rows]
    return spark.createDataFrame(rows, "region string, division string, enterprises bigint, turnover bigint, status string")
