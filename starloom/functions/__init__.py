"""Column expressions: native Spark functions composed for this domain.

Everything here returns a ``Column`` so that it runs inside whole-stage
code generation; no Python runs per row.
"""
