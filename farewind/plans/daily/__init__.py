"""The daily pipeline, from landed feeds to marts."""
