"""DataFrame -> DataFrame operators of the validated, market and report layers."""
