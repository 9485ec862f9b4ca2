"""Readers and writers: raw tables, the post store, prices, lists, responses, exports."""
