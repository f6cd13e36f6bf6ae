"""Expression builders. Each returns a Spark SQL string for ``selectExpr``, ``where`` or ``expr``.

A specification expands into several hundred expression nodes. As SQL strings they reach the JVM
in a handful of calls, whereas ``Column`` operators would need at least one call per node.
"""
