"""Column expressions shared by the operators."""

from cadenza.functions.draws import (
    binomial_cdf,
    copies_from_cdf,
    expand_copies,
    keyed_draw,
    number_copies,
    poisson_cdf,
    poisson_copies,
    row_key,
    sql_keyed_draw,
    sql_row_key,
)

__all__ = [
    "binomial_cdf",
    "copies_from_cdf",
    "expand_copies",
    "keyed_draw",
    "number_copies",
    "poisson_cdf",
    "poisson_copies",
    "row_key",
    "sql_keyed_draw",
    "sql_row_key",
]
