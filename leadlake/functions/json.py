"""Reading fields out of JSON text with one parse per column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType


def schema_for_paths(paths: dict[str, list]) -> StructType:
    """A ``from_json`` schema with string leaves covering every path.

    A path is a list of object keys and array indexes; arrays hold objects or scalars. Leaves are read
    as text, so a subtree comes back as its JSON text.
    """
    tree: dict = {}
    for path in paths.values():
        node = tree
        for i, step in enumerate(path):
            last = i == len(path) - 1
            key = ("[]",) if isinstance(step, int) else step
            if last:
                node.setdefault(key, None)
            else:
                child = node.get(key)
                if child is None:
                    child = {}
                    node[key] = child
                node = child

    def build(node: dict) -> StructType | ArrayType:
        fields = []
        for key, child in node.items():
            if key == ("[]",):
                raise ValueError("an array index must follow an object key")
            if child is None:
                fields.append(StructField(key, StringType()))
            elif ("[]",) in child:
                inner = child[("[]",)]
                elem = StringType() if inner is None else build(inner)
                fields.append(StructField(key, ArrayType(elem)))
            else:
                fields.append(StructField(key, build(child)))
        return StructType(fields)

    return build(tree)


def extract_paths(text: Column, paths: dict[str, list], strict: bool = False) -> dict[str, Column]:
    """One parsed struct per column, then each output as a path into it (missing gives NULL).

    Malformed JSON gives NULL for every path instead of failing the job, unless ``strict``.
    """
    parsed = F.from_json(text, schema_for_paths(paths), {"mode": "FAILFAST" if strict else "PERMISSIVE"})
    out = {}
    for name, path in paths.items():
        c = parsed
        for step in path:
            c = F.get(c, step) if isinstance(step, int) else c.getField(step)
        out[name] = c
    return out
