FROM {{fct_reservations}}
