from rainroute.cli import main

main()
