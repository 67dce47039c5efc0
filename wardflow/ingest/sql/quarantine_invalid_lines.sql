SELECT filepath, payload, reasons FROM ${new_landed_lines} WHERE reasons != []
