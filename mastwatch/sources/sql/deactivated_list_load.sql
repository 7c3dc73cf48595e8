SELECT * FROM deactivated_list
