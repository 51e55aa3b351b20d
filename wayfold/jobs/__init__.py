"""Job entry points that read input paths or maintain tables. Run them with `python -m wayfold`."""
