"""Network addresses and the most specific network that contains each."""

from __future__ import annotations

import ipaddress
import sys
from collections.abc import Iterable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.operators.rule_table import BROADCAST_BYTES, table_bytes


def bits_of(text: str | None) -> str | None:
    """An IPv4 or IPv6 address as ``4:`` or ``6:`` and its bits; None if the text is anything else."""
    try:
        address = ipaddress.ip_address(text or "")
    except ValueError:
        return None
    return None if "%" in text else f"{address.version}:{int(address):0{address.max_prefixlen}b}"


def address_bits(text: Column) -> Column:
    """``bits_of`` as a column."""
    @F.pandas_udf("string")
    def bits(texts: pd.Series) -> pd.Series:
        return texts.map(bits_of)

    return bits(text)


def network_table(spark: SparkSession, networks: Iterable[str]) -> DataFrame:
    """``network, prefix`` of blocks such as ``192.0.2.0/24``, with the block's fixed bits; equal blocks once."""
    rows = {}
    for network in networks:
        block = ipaddress.ip_network(network, strict=False)
        rows.setdefault(bits_of(str(block.network_address))[:2 + block.prefixlen], network)
    return spark.createDataFrame([(n, p) for p, n in rows.items()], "network string, prefix string")


def with_network(addresses: DataFrame, networks: DataFrame, bits: str = "bits",
                 broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Add ``network``: the block with the longest prefix that contains each address, or null.

    ``addresses`` are distinct in ``bits``.  Every address is looked up by equality, once for
    each prefix length in use (160 at most), however many networks there are.
    """
    lengths = [r[0] for r in networks.select(F.length("prefix")).distinct().collect()]
    prefixes = F.array_distinct(F.array(*[F.substring(bits, 1, n) for n in lengths])) if lengths else F.array().cast("array<string>")
    asked = addresses.select(bits, F.explode(prefixes).alias("prefix"))
    known = F.broadcast(networks) if table_bytes(networks) <= broadcast_bytes else networks
    found = asked.join(known, "prefix").groupBy(bits).agg(F.max_by("network", F.length("prefix")).alias("network"))
    return addresses.join(found, bits, "left")


cloudpickle.register_pickle_by_value(sys.modules[__name__])
