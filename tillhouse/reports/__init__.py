"""The sales view and the reports built on it. ``source`` is a warehouse or a folder of table copies."""
