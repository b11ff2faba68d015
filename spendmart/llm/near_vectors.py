"""Near-duplicate embeddings by randomised-rotation binary codes.

A vector is normalised, turned by a random rotation and stored as four bits a coordinate, the sign
first, with two correction factors.  The signs of one vector times the corrected levels of another give an
unbiased estimate of their cosine with a known error bound.  Only these codes are shuffled to
where vectors meet.  Pairs whose bound reaches the threshold are undecided: their full vectors, and no
others, are fetched and multiplied exactly, in double precision.

Pairs meet where KEY_BITS or more signs of one of several rotations agree.  There are so many of
these tables that a pair right at the threshold is missed by all with a chance of MISS at most, and
one above it far less often.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmart.llm.components import connected_components
from spendmart.session import new_run_dir, stage

MISS = 0.001
KEY_BITS = 4
KEY_ROWS = 4096
BLOCK_ROWS = 1024
PACK_ROWS = 8192
#: Standard deviations of the estimate's error that a pair is given before it is ruled out.
BOUND = 6.0

USABLE = (
    "vec_id IS NOT NULL AND label IS NOT NULL AND size(embedding) > 0 AND exists(embedding, x -> x <> 0)"
    " AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))"
)


def unit_vectors(vectors: pd.Series) -> np.ndarray:
    units = np.stack(vectors.to_numpy()).astype("f8")
    units /= np.abs(units).max(1, keepdims=True)
    return units / np.linalg.norm(units, axis=1, keepdims=True)


def rotation(dim: int, seed: int) -> np.ndarray:
    q, r = np.linalg.qr(np.random.default_rng([dim, seed]).normal(size=(dim, dim)))
    return q * np.sign(np.diag(r))


def table_keys(units: np.ndarray, bits: int, tables: int) -> np.ndarray:
    """A column per table: ``bits`` signs of each vector under the table's rotation."""
    dim, out, seed = units.shape[1], [], 1
    while len(out) < tables:
        signs = units @ rotation(dim, seed).T > 0
        take = max(1, dim // bits)
        for k in range(min(take, tables - len(out))):
            own = signs[:, k * bits : (k + 1) * bits]
            out.append(own @ (1 << np.arange(own.shape[1], dtype="i8")))
        seed += 1
    return np.stack(out, 1)


def encode_units(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed four-bit codes, and the correction factors of their signs and of their levels."""
    dim = units.shape[1]
    turned = units @ rotation(dim, 0).T
    size = np.abs(turned)
    levels = np.minimum(size * (8 / size.max(1, keepdims=True)), 7).astype("u1")
    halves = np.pad(levels | ((turned > 0).astype("u1") << 3), ((0, 0), (0, dim % 2)))
    return halves[:, ::2] << 4 | halves[:, 1::2], size.sum(1) / math.sqrt(dim), 1 / (size * (levels + 0.5)).sum(1)


def undecided(codes: np.ndarray, dim: int, sign_factor: np.ndarray, level_factor: np.ndarray, least: float) -> np.ndarray:
    """Which pairs may have a cosine of ``least`` or more by their codes, as a symmetric matrix."""
    halves = np.stack([codes >> 4, codes & 15], 2).reshape(len(codes), -1)[:, :dim]
    signs = np.where(halves > 7, 1, -1).astype("f4")
    levels = signs * ((halves & 7) + np.float32(0.5)) * level_factor[:, None].astype("f4")
    rounding = max(0.0, float((levels**2).sum(1).max()) - 1)
    spread = np.sqrt(np.maximum(0, 1 - sign_factor**2) * (1 - least**2) / max(1, dim - 1) + rounding / dim)
    floor = (least * sign_factor - BOUND * spread - 1e-4) * math.sqrt(dim)
    maybe = signs @ levels.T >= floor[:, None].astype("f4")
    maybe &= maybe.T.copy()
    np.fill_diagonal(maybe, False)
    return maybe


def roots(links: np.ndarray) -> np.ndarray:
    """The first row of each row's component."""
    root = np.arange(len(links))
    while True:
        lower = np.minimum(root, np.where(links, root[None, :], len(links)).min(1, initial=len(links)))
        lower = lower[lower]
        if (lower == root).all():
            return root
        root = lower


def linked_vectors(vectors: DataFrame, least: float) -> DataFrame:
    """``vectors`` (vec_id, embedding, label) -> vec_id, n_links, component_id, kept, one row for each row.

    Vectors with equal labels are linked when their cosine is ``least`` or more.  n_links counts
    the other rows linked directly, component_id is the smallest vec_id reachable.  Vectors
    that are missing, zero or hold missing or non-finite numbers, and rows without a label or
    vec_id, are linked with nothing.  Only vectors of the same length are compared.  Different
    vectors under one vec_id count their own links and are in one component.
    """
    spark, run = vectors.sparkSession, new_run_dir(vectors.sparkSession, "near-vectors")
    same = {"same_1": F.xxhash64("label", "embedding"), "same_2": F.xxhash64("embedding", "label")}
    usable = vectors.where(USABLE).select("vec_id", "embedding", "label")
    distinct = usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    distinct = stage(spark, distinct.withColumns(same), run, "distinct")
    rows = distinct.count()
    bits = max(KEY_BITS, math.ceil(math.log2(max(1, rows / KEY_ROWS))))
    agree = 1 - math.acos(least) / math.pi
    tables = math.ceil(math.log(1 / MISS) / -math.log1p(-(agree**bits)))
    width = 2 if bits <= 16 else 8

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dim, part in batch.groupby(batch["embedding"].map(len)):
                units = unit_vectors(part["embedding"])
                codes, sign_factor, level_factor = encode_units(units)
                keys = table_keys(units, bits, tables)
                yield part[["node", "same_1", "label"]].assign(
                    dim=dim, code=[c.tobytes() for c in codes], sign_factor=sign_factor, level_factor=level_factor,
                    keys=list(keys), marks=[k.tobytes() for k in keys.astype(f"<u{width}")],
                )

    schema = "node long, same_1 long, label int, dim int, code binary, sign_factor float, level_factor float, keys array<long>, marks binary"
    coded = stage(spark, distinct.select("node", "same_1", "label", "embedding").mapInPandas(encode, schema), run, "codes")
    cell = ["label", "dim", "table", "key"]
    keyed = coded.select("*", F.posexplode("keys").alias("table", "key")).drop("keys")
    counts = keyed.groupBy(*cell).agg(F.count("*").alias("n")).where("n > 1")
    packs = max(1, rows * tables // PACK_ROWS)
    met = (
        keyed.join(counts, cell)
        .withColumn("marks", F.expr(f"substring(marks, 1, {width} * table)"))  # keys in earlier tables
        .withColumn("blocks", F.expr(f"CAST(ceil(n / {BLOCK_ROWS}) AS BIGINT)"))
        .withColumn("block", F.expr("pmod(xxhash64(node, 3), blocks)"))
        .withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        .withColumn("pack", F.expr(f"CASE WHEN n > {BLOCK_ROWS // 4} THEN xxhash64(label, dim, table, key, low, high) ELSE pmod(xxhash64(label, dim, table, key), {packs}) END"))
        .drop("other", "blocks", "n")
    )

    def compare(pack: pd.DataFrame) -> pd.DataFrame:
        out = []
        for at, ((_, dim, table, _, low, high), part) in enumerate(pack.groupby([*cell, "low", "high"])):
            part = part.sort_values(["node", "same_1"])
            codes = np.frombuffer(b"".join(part["code"]), "u1").reshape(len(part), -1)
            maybe = undecided(codes, dim, part["sign_factor"].to_numpy("f8"), part["level_factor"].to_numpy("f8"), least)
            if low != high:
                block = part["block"].to_numpy()
                maybe &= block[:, None] != block[None, :]
            some = maybe.any(1)
            maybe, part = maybe[some][:, some], part[some]
            marks = np.frombuffer(b"".join(part["marks"]), f"<u{width}").reshape(len(part), table)
            for mark in marks.T:  # a pair is compared in the first table where it meets
                maybe &= mark[:, None] != mark[None, :]
            some = maybe.any(1)
            if some.any():
                partners = np.packbits(maybe[some][:, some], axis=1)
                out.append(pd.DataFrame({"pack": part["pack"][some], "cell": at, "node": part["node"][some], "same_1": part["same_1"][some], "partners": [p.tobytes() for p in partners]}))
        return pd.concat(out) if out else pd.DataFrame({"pack": [], "cell": [], "node": [], "same_1": [], "partners": []})

    def decide(pack: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, part in pack.groupby("cell"):
            part = part.sort_values(["node", "same_1"])
            partners = np.frombuffer(b"".join(part["partners"]), "u1").reshape(len(part), -1)
            units, nodes = unit_vectors(part["embedding"]), part["node"].to_numpy()
            near = np.unpackbits(partners, axis=1, count=len(part)).astype(bool) & (units @ units.T >= least)
            out.append(pd.DataFrame({"node": nodes, "same_1": part["same_1"], "links": near @ part["copies"].to_numpy(), "root": nodes[roots(near)]})[near.any(1)])
        return pd.concat(out)

    open_pairs = stage(spark, met.groupBy("pack").applyInPandas(compare, "pack long, cell int, node long, same_1 long, partners binary"), run, "undecided")
    fetched = open_pairs.join(distinct.select("node", "same_1", "embedding", "copies"), ["node", "same_1"])
    found = stage(spark, fetched.groupBy("pack").applyInPandas(decide, "node long, same_1 long, links long, root long"), run, "found")
    components = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node", "same_1").agg(F.sum("links").alias("links"))
    known = distinct.join(links, ["node", "same_1"], "left").join(components, "node", "left").select(
        *same, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"),
    )
    linked = usable.select("vec_id", *[c.alias(name) for name, c in same.items()]).join(known, [*same]).select("vec_id", "n_links", "component_id")
    alone = vectors.where(f"NOT coalesce({USABLE}, false)").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
