"""Text compared without case and accents, and with everything else."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tablewash.functions import text as T


@pytest.mark.parametrize("a, b, same", [
    ("Café", "CAFE", True), ("Café", "café", True), ("ÅNGSTRÖM", "angstrom", True), ("Ёлка", "елка", True), ("ΆΛΦΑ", "αλφα", True), ("Ấ", "a", True),
    ("Apt ²", "Apt 2", False), ("Straße", "Strasse", False), ("a\x01b", "ab", False), ("a b", "ab", False), ("a", "a ", False), ("ø", "o", False)])
def test_fold(spark, a, b, same):
    assert spark.range(1).select(T.fold(F.lit(a)) == T.fold(F.lit(b))).first()[0] is same
