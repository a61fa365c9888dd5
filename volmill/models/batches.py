"""Convert between grouped Arrow columns and flat NumPy arrays, to process all groups in a batch in one pass."""

import numpy as np
import pyarrow as pa


def flatten(groups: pa.ListArray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Flatten a list-of-structs column into each struct's parent row index and one array per field."""
    structs = groups.flatten()
    row_indices = np.repeat(np.arange(len(groups)), groups.value_lengths().to_numpy())
    return row_indices, {
        field.name: structs.field(field.name).to_numpy(zero_copy_only=False)
        for field in structs.type
    }


def struct_column(**fields: np.ndarray) -> pa.StructArray:
    """Build a struct column from arrays of equal length."""
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )


def list_column(row_indices: np.ndarray, values: pa.Array, n_rows: int) -> pa.ListArray:
    """Build a column of ``n_rows`` lists from values that are already sorted by parent row index."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32), values
    )
