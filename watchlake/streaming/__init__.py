"""Structured Streaming jobs. Each `start_*` function returns its running query.

By default, a query processes all available data and stops, so it can be run on a schedule. Pass a
`trigger` such as `{"processingTime": "5 minutes"}` to keep it running.
"""
