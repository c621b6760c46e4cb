SELECT place_id, name, admin2, borough FROM place_boroughs
