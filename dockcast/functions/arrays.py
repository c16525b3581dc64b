"""SQL expression builders for small arrays. The expressions can also be nested inside lambdas."""


def let(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` within ``body`` so that it is evaluated only once.

    An intermediate column does not guarantee this: predicate pushdown inlines a column's expression at every
    reference, including inside lambdas that run per element.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def pushdown_barrier(expr: str) -> str:
    """Wrap ``expr`` to block predicate pushdown, so that it is evaluated once per row."""
    return f"explode(array({expr}))"


def sorted_array_median(sorted_values: str) -> str:
    """Return the median of a sorted array without nulls: the mean of the middle two for even lengths, null if empty."""
    lower, upper = (
        f"get({sorted_values}, int((size({sorted_values}) - {offset}) div 2))"
        for offset in (1, 0)
    )
    return f"((double({lower}) + {upper}) / 2)"


def array_median(values: str) -> str:
    """Return the median of an array's non-null elements."""
    return let(
        "ascending",
        f"sort_array(array_compact({values}))",
        sorted_array_median("ascending"),
    )


def value_counts(values: str, field_name: str) -> str:
    """Return a (``field_name``, count ``n``) struct per distinct element by run-length encoding the sorted array."""
    run_ends = "array_compact(transform(ascending, (value, i) -> if(value <=> get(ascending, i + 1), NULL, i)))"
    run_to_struct = f"(last, i) -> struct(ascending[last] AS {field_name}, last - coalesce(get(ends, i - 1), -1) AS n)"
    return let(
        "ascending",
        f"sort_array({values})",
        let("ends", run_ends, f"transform(ends, {run_to_struct})"),
    )
