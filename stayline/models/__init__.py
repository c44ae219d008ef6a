"""Per-client churn models, trained, scored and explained for all clients in the same Spark jobs.

Models are table rows with the ``linear_models`` or ``boosted_trees`` schema, so newly trained and
stored models use the same scoring code.
"""
