"""Column expressions shared by the operators.  All are built-in Spark
expressions, so they run inside whole-stage code generation."""

from adlens.functions.geohash import with_geohash
from adlens.functions.numbers import jvm_double, jvm_int, valid_double, valid_int
from adlens.functions.text import not_blank, split_literal

__all__ = [
    "with_geohash", "jvm_double", "jvm_int", "valid_double", "valid_int",
    "not_blank", "split_literal",
]
