"""Inputs and storage: the distributed workbook reader and the Warehouse that publishes
tables, change feeds and cursors together."""
