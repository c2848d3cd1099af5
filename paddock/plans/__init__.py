"""The racing jobs and reports, built from the operators."""
