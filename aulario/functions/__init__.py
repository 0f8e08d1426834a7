"""Reusable column functions. All except the HTML parser use built-in Spark expressions."""
