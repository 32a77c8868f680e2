"""The housing pipelines, reports and end-to-end flows, composed from operators."""
