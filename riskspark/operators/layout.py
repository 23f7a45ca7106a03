"""Wide-to-map layout of applicant tables.

Cleaned applications and the feature table are wide (one column per value).
For exchange they are also given as three maps keyed by column name: whole
numbers in ``counts``, real numbers in ``amounts`` and text in ``texts``.
Packing is a projection, so it adds no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MAP_OF = {"counts": "bigint", "amounts": "double", "texts": "string"}
_INTEGRAL = ("bigint", "int", "smallint", "tinyint")


def map_group(dtype: str) -> str:
    if dtype in _INTEGRAL or dtype == "boolean":
        return "counts"
    if dtype in ("double", "float") or dtype.startswith("decimal"):
        return "amounts"
    return "texts"


def pack_maps(df: DataFrame, id_columns: tuple[str, ...] = ("SK_ID_CURR", "TARGET")) -> DataFrame:
    """Keep `id_columns` and pack every other column into counts, amounts and texts maps."""
    ids = [c for c in id_columns if c in df.columns]
    groups: dict[str, list[str]] = {"counts": [], "amounts": [], "texts": []}
    for name, dtype in df.dtypes:
        if name not in ids:
            groups[map_group(dtype)].append(name)
    maps = []
    for group, value_type in _MAP_OF.items():
        names = groups[group]
        if names:
            m = F.map_from_arrays(
                F.array(*[F.lit(n) for n in names]), F.array(*[F.col(n).cast(value_type) for n in names])
            )
        else:
            m = F.create_map().cast(f"map<string,{value_type}>")
        maps.append(m.alias(group))
    return df.select(*ids, *maps)
