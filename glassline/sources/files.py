"""Files that tasks open themselves, wherever Spark keeps them."""

from __future__ import annotations

import pyarrow.fs as pafs

# Hadoop's names for stores, and Arrow's.
_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def arrow_address(address: str) -> str:
    """An address as Spark writes it, with the scheme by which Arrow knows the store."""
    scheme, mark, rest = address.partition(":")
    return _SCHEMES.get(scheme, scheme) + mark + rest


def open_address(address: str) -> tuple[pafs.FileSystem, str]:
    """The file system of an address and the path in it."""
    return pafs.FileSystem.from_uri(arrow_address(address))
