SELECT * FROM counter_cells
