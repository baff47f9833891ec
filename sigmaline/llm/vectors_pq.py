"""Near-duplicate embeddings by an inverted file with product quantisation.

Unit vectors lie in coarse lists around centroids. Within a list a vector is
kept as short codes of its residual, one per subspace, with the distance
between the vector and what its codes stand for. A query visits every list
that can hold a vector near enough, looks up distances to the codes in a
table, keeps what can be near given each vector's coding error, and settles
those candidates by their exact cosine. Both bounds are geometric, so no link
is lost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigmaline.llm.components import connected_components, star_links
from sigmaline.llm.textmap import bounded_sample, stash

# Vectors the centroids and codebooks are fitted on at most (about); all vectors are indexed.
TRAINING_ROWS = 10_000
SUBSPACES = 8
CODES = 64

# Vectors compared with as many others at a time.
BLOCK = 512


def _centroids(points: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """k-means from evenly spaced starting points."""
    centres = points[np.linspace(0, len(points) - 1, min(count, len(points))).astype(int)].copy()
    for _ in range(rounds):
        nearest = _squares(points, centres).argmin(axis=1)
        for k in np.unique(nearest):
            centres[k] = points[nearest == k].mean(axis=0)
    return np.unique(centres, axis=0)


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a ** 2).sum(axis=1)[:, None] + (b ** 2).sum(axis=1) - 2 * a @ b.T, 0)


class ProductQuantiser:
    """Coarse centroids and, per subspace, a codebook of residuals."""

    def __init__(self, points: np.ndarray, lists: int):
        self.lists = _centroids(points, lists)
        residuals = points - self.lists[_squares(points, self.lists).argmin(axis=1)]
        self.cuts = np.linspace(0, points.shape[1], min(SUBSPACES, points.shape[1]) + 1).astype(int)
        self.books = [_centroids(residuals[:, a:b], CODES) for a, b in zip(self.cuts, self.cuts[1:])]

    def encode(self, points: np.ndarray, reach: float) -> tuple[np.ndarray, ...]:
        """Home list, codes and coding error of each point, and the lists within its reach.

        A list holds the points nearer to its centroid than to any other. So
        a point within ``reach`` can be in it only if the plane half-way
        between the two centroids is that near.
        """
        far = _squares(points, self.lists)
        home = far.argmin(axis=1)
        residuals = points - self.lists[home]
        codes = np.stack([_squares(residuals[:, a:b], book).argmin(axis=1)
                          for a, b, book in zip(self.cuts, self.cuts[1:], self.books)], axis=1).astype(np.uint8)
        decoded = np.concatenate([book[codes[:, m]] for m, book in enumerate(self.books)], axis=1)
        error = np.sqrt(((residuals - decoded) ** 2).sum(axis=1))
        apart = np.sqrt(_squares(self.lists, self.lists))[home]
        plane = (far - far[np.arange(len(points)), home][:, None]) / np.maximum(2 * apart, 1e-12)
        near = plane <= reach + 1e-6
        near[np.arange(len(points)), home] = True
        return home, codes, error, near

    def distances(self, queries: np.ndarray, home: int, codes: np.ndarray) -> np.ndarray:
        """From each query to what each row of ``codes`` in list ``home`` stands for."""
        residuals, total = queries - self.lists[home], 0
        for m, (a, b, book) in enumerate(zip(self.cuts, self.cuts[1:], self.books)):
            total = total + _squares(residuals[:, a:b], book)[:, codes[:, m]]
        return np.sqrt(total)


def _unit(values: np.ndarray, width: int) -> np.ndarray:
    """Vectors of length 1, in double precision."""
    points = values.astype(np.float64).reshape(-1, width)
    points = points / np.abs(points).max(axis=1, keepdims=True)
    return points / np.sqrt((points ** 2).sum(axis=1, keepdims=True))


def near_vectors(vectors: DataFrame, cosine: float = 0.98, key: str = "vec_id", vector: str = "embedding",
                 group: str = "label") -> DataFrame:
    """``key, n_links, component_id`` for every row.

    Two vectors of one non-null ``group`` and of equal length are linked if
    their cosine is ``cosine`` or more. ``component_id`` is the smallest key
    reachable. Vectors that are null, all zero, or hold a null or non-finite
    value link with nothing. Each length has an index of its own. Equal vectors are compared once and
    counted as often as they occur, so a large group of copies costs no more
    than one vector. ``key`` must be an integer.
    """
    whole = F.expr(f"forall(`{vector}`, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(`{vector}`, x -> x <> 0)")
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(group).alias("part"), F.col(vector).alias("point"),
                          F.coalesce(whole & F.col(group).isNotNull(), F.lit(False)).alias("usable"))
    linked = rows.where("not usable").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    for width, in sorted(rows.where("usable").select(F.size("point")).distinct().collect()):
        linked = linked.union(_near_of_one_length(rows.where(F.col("usable") & (F.size("point") == width)), width, cosine))
    return linked.withColumnRenamed("id", key)


def _near_of_one_length(rows: DataFrame, width: int, cosine: float) -> DataFrame:
    """``id, n_links, component_id`` of vectors that all have ``width`` values."""
    spark = rows.sparkSession
    distinct = stash(rows.groupBy("part", "point").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vectors")

    total = distinct.count()
    sample = bounded_sample(distinct.select("id", "point"), TRAINING_ROWS, "id").orderBy("id").toArrow()["point"].combine_chunks()
    model = spark.sparkContext.broadcast(ProductQuantiser(_unit(np.asarray(sample.flatten()), width), min(TRAINING_ROWS // 20, 1 + int(total ** 0.5) // 20)))
    reach = float(np.sqrt(2 - 2 * cosine))
    stored_as = np.dtype({"float": "f4", "double": "f8"}[distinct.schema["point"].dataType.elementType.simpleString()])

    filed = distinct.mapInArrow(lambda batches: _file(batches, model.value, width, reach),
                                f"part {distinct.schema['part'].dataType.simpleString()}, list int, query boolean, id long, copies long, point binary, codes binary, error double")
    # Range partitions and blocks of bounded size split a crowded list.
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = ("part", "list", "query", "id")
    ordered = stash(filed, "filed").repartitionByRange(partitions, *order).sortWithinPartitions(*order)
    blocks = stash(ordered.mapInArrow(_blocks, filed.select("part", "list", "query").schema.simpleString()[7:-1].replace(":", " ")
                                      + ", ids binary, copies binary, points binary, codes binary, errors binary"), "blocks")
    stored = blocks.where("not query").drop("query")
    asked = blocks.where("query").select("part", "list", F.col("ids").alias("asked_ids"), F.col("points").alias("asked_points"))
    found = stash(asked.join(stored, ["part", "list"]).drop("part").mapInArrow(
        lambda batches: _compare(batches, model.value, width, stored_as, reach, cosine), "a long, b long, links long"), "found", rows_at_once=50)

    counts = found.where("b is null").groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    joined = connected_components(found.where("b is not null").select("a", "b"))
    classes = (distinct.join(counts, "id", "left").join(joined, "id", "left")
               .select("part", "point", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                       F.coalesce("component", "id").alias("component_id")))
    return rows.join(classes, ["part", "point"]).select("id", "n_links", "component_id")


def _file(batches, model: ProductQuantiser, width: int, reach: float):
    """Each vector under its home list, and once more under every list it must ask."""
    for batch in batches:
        for start in range(0, batch.num_rows, 2048):
            part = batch.slice(start, 2048)
            points = _unit(np.asarray(part.column("point").flatten()), width)
            home, codes, error, near = model.encode(points, reach)
            who, where = np.nonzero(near)
            n = len(home)
            owner = np.concatenate([np.arange(n), who])
            data = [p.tobytes() for p in np.asarray(part.column("point").flatten()).reshape(-1, width)]
            yield pa.RecordBatch.from_pydict({
                "part": part.column("part").take(pa.array(owner)), "list": pa.array(np.concatenate([home, where]), pa.int32()),
                "query": pa.array(np.arange(len(owner)) >= n), "id": part.column("id").take(pa.array(owner)),
                "copies": part.column("copies").take(pa.array(owner)), "point": pa.array([data[i] for i in owner], pa.binary()),
                "codes": pa.array([c.tobytes() for c in codes] + [b""] * len(who), pa.binary()),
                "error": pa.array(np.concatenate([error, np.zeros(len(who))]))})


def _blocks(batches):
    """Runs of at most BLOCK sorted rows of one list, each as a single row."""
    for batch in batches:
        keys = [batch.column(name).dictionary_encode().indices.to_numpy() for name in ("part", "list", "query")]
        new = np.flatnonzero(np.any([k[1:] != k[:-1] for k in keys], axis=0)) + 1
        starts = [x for a, b in zip([0, *new.tolist()], [*new.tolist(), batch.num_rows]) for x in range(a, b, BLOCK)]
        parts = [(a, b) for a, b in zip(starts, [*starts[1:], batch.num_rows]) if b > a]
        first = pa.array([a for a, _ in parts], pa.int64())
        ids, copies, errors = (batch.column(name).to_numpy() for name in ("id", "copies", "error"))
        points, codes = batch.column("point").to_pylist(), batch.column("codes").to_pylist()
        binary = pa.binary()
        yield pa.RecordBatch.from_pydict({
            **{name: batch.column(name).take(first) for name in ("part", "list", "query")},
            "ids": pa.array([ids[a:b].tobytes() for a, b in parts], binary), "copies": pa.array([copies[a:b].tobytes() for a, b in parts], binary),
            "points": pa.array([b"".join(points[a:b]) for a, b in parts], binary), "codes": pa.array([b"".join(codes[a:b]) for a, b in parts], binary),
            "errors": pa.array([errors[a:b].tobytes() for a, b in parts], binary)})


def _compare(batches, model: ProductQuantiser, width: int, stored_as: np.dtype, reach: float, cosine: float):
    """Link counts of each query in a stored block, and links that join the same vectors."""
    for batch in batches:
        for row in batch.to_pylist():
            asked, stored = (np.frombuffer(row[name], np.int64) for name in ("asked_ids", "ids"))
            queries, points = (_unit(np.frombuffer(row[name], stored_as), width) for name in ("asked_points", "points"))
            codes = np.frombuffer(row["codes"], np.uint8).reshape(len(stored), -1)
            near = model.distances(queries, row["list"], codes) <= reach + np.frombuffer(row["errors"]) + 1e-6
            some, others = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
            exact = near[np.ix_(some, others)] & (queries[some] @ points[others].T >= cosine) & (asked[some][:, None] != stored[others])
            links = exact @ np.frombuffer(row["copies"], np.int64)[others]
            i, j = np.nonzero(exact)
            ids, place = np.unique(np.concatenate([asked[some], stored[others]]), return_inverse=True)
            a, b = star_links(place[i], place[len(some) + j], ids)
            hit = links > 0
            yield pa.RecordBatch.from_pydict({
                "a": pa.array(np.concatenate([asked[some][hit], a])),
                "b": pa.concat_arrays([pa.nulls(int(hit.sum()), pa.int64()), pa.array(b)]),
                "links": pa.concat_arrays([pa.array(links[hit]), pa.nulls(len(a), pa.int64())])})
