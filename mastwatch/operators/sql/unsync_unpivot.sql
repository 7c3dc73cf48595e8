SELECT * FROM sync_cells
