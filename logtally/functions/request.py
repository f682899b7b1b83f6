"""Column expressions over the request line ``METHOD path PROTOCOL``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def request_tokens(request: Column) -> Column:
    """The request line split on single spaces, empty tokens kept (a doubled space gives '')."""
    return F.split(request, " ", -1)


def request_token(request: Column, index: int) -> Column:
    """Token ``index`` (0-based) of the request line, or null when the line is shorter."""
    return F.get(request_tokens(request), index)


def page_of_request(request: Column) -> Column:
    """The product page of a request line: the fourth '/'-part of its path.

    The path is the second space-separated token with all trailing '/' removed;
    a leading '/' makes an empty first part, so ``GET /shop/toys/sku-1 HTTP/1.1``
    gives ``sku-1`` and ``/shop/toys/sku-1/reviews`` also gives ``sku-1``.  Case,
    query strings and escapes are kept; ``/a/b//c`` gives ''.  Null when the line
    has no second token or the path has fewer than four parts.
    """
    path = F.regexp_replace(request_token(request, 1), r"/+\z", "")
    return F.get(F.split(path, "/", -1), 3)
