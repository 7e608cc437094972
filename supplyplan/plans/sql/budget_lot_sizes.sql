-- PL01 lot size per material (repeated plant rows count once).
SELECT DISTINCT material, lot_size AS plant_lot_size FROM material_plants WHERE plant = 'PL01'
