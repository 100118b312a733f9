"""Schema inference for CSV files with more or fewer columns than the declared schema."""

from collections.abc import Sequence

from pyspark.sql.functions import array, col, count

from tillroll.functions import values
from tillroll.sources.csv_files import CsvText
from tillroll.sources.csv_parser import GOOD, FileSchema, parse_lines

# Parsers to try on undeclared columns, narrowest type first. The fallback is string.
_CANDIDATE_PARSERS = (values.parse_integer, values.parse_number, values.parse_boolean)


def deduplicate_column_names(
    header: Sequence[str], declared_schema: FileSchema
) -> tuple[str, ...]:
    """Return the column names, suffixing empty or duplicate ones (case-insensitive) with their position."""
    used_names = {name.lower() for name in header if name in declared_schema} | {""}
    column_names = []
    for position, name in enumerate(header):
        if name not in declared_schema or header.index(name) != position:
            while name.lower() in used_names:
                name = f"{name}_{position + 1}"
            used_names.add(name.lower())
        column_names.append(name)
    return tuple(column_names)


def infer_file_schema(
    csv_text: CsvText, declared_schema: FileSchema
) -> tuple[CsvText, FileSchema]:
    """Return a single file's text with deduplicated column names, and a schema matching its header.

    Declared columns keep their types. Undeclared columns get the narrowest type that fits all their
    values in valid lines, which costs an extra pass over files that have such columns.
    """
    ((path, header),) = csv_text.headers.items()
    column_names = deduplicate_column_names(header, declared_schema)
    csv_text = CsvText({path: column_names}, csv_text.lines)
    schema = {
        name: declared_schema.get(name, values.parse_text) for name in column_names
    }

    undeclared_columns = [name for name in column_names if name not in declared_schema]
    if undeclared_columns:
        count_exprs = [
            array(
                count(value), *(count(parse(value)) for parse in _CANDIDATE_PARSERS)
            ).alias(f"counts{index}")
            for index, value in enumerate(
                col("record")[name] for name in undeclared_columns
            )
        ]
        counts_row = (
            parse_lines(csv_text, schema)
            .filter(col("status") == GOOD)
            .agg(*count_exprs)
            .first()
        )
        for name, (non_null_count, *parsed_counts) in zip(
            undeclared_columns, counts_row, strict=True
        ):
            if non_null_count and non_null_count in parsed_counts:
                schema[name] = _CANDIDATE_PARSERS[parsed_counts.index(non_null_count)]
    return csv_text, schema
