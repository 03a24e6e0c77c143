FROM {{fct_invoice_line_items}}
